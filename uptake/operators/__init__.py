"""The adoption analyses, each a lazy ``DataFrame -> DataFrame`` transformation.

Operators take canonical events (``user_id``, ``feature``, ``event_type``,
``event_time``) and optionally canonical users (``user_id``, ``user_type``,
``signup_date``).  They trigger no action, cache nothing and keep no state.
"""
