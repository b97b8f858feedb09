"""Fixed schemas of every input and of the canonical event and user shapes.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

# Raw export of feature uses: every column is text, as exported.
RAW_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# Raw export of accounts: every column is text.
RAW_USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("signup_date", T.StringType()),
    ]
)

# Canonical events: the input of every adoption operator.
EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
    ]
)

# Canonical users: one row per user_id.
USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

# Quarantined raw event rows with the reason they were refused.
REJECTED = T.StructType(list(RAW_EVENTS.fields) + [T.StructField("reason", T.StringType())])

# Typed warehouse events.
PRODUCT_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_name", T.StringType()),
    ]
)

# Typed warehouse accounts.
PRODUCT_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("activated_at", T.TimestampNTZType()),
    ]
)

# The product's feature catalog.
FEATURE_CATALOG = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

# Typed events of features followed from their launch.
LAUNCH_EVENTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("happened_at", T.TimestampNTZType()),
    ]
)
