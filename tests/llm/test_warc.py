import gzip
import hashlib
import io
import json
import os

from uptake.llm.warc import archive_pages, normalise, page_record, records


def test_stream_becomes_one_member_per_record():
    payloads = [b"", b"\r\n\r\n", "é".encode() * 500]
    stream = gzip.compress(b"".join(page_record(str(i), "http://a/\r\nWARC-Type: x", p) for i, p in enumerate(payloads)))
    out = io.BytesIO()
    index = normalise(io.BytesIO(stream), out, {2: "0"})
    packed = out.getvalue()
    assert sum(e["length"] for e in index) == len(packed)
    for i, entry in enumerate(index):
        member = gzip.decompress(packed[entry["offset"]:entry["offset"] + entry["length"]])
        (headers, block), = records(io.BytesIO(member))
        assert headers["WARC-Record-ID"] == f"<urn:page:{i}>"
        assert headers["WARC-Type"] == ("revisit" if i == 2 else "response")
        assert block.partition(b"\r\n\r\n")[2] == (b"" if i == 2 else payloads[i])


def test_pages_round_trip(spark, scratch):
    same = "<p>" + "x" * 200
    pages = [(5, "http://a/", same), (2, None, same), (2, None, same), (9, "", same), (1, "u", "short"),
             (3, "u", "short"), (4, "u", None), (6, "u", ""), (None, "u", same), (7, "u", "é" * 50), (8, "u", "é" * 50)]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, archive string")
    found = archive_pages(df.repartition(3), scratch).collect()
    payload = {i: (h or "").encode() for i, _, h in pages}
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in found) == sorted(
        (str(i), len(payload[i]), hashlib.sha256(payload[i]).hexdigest()) for i, *_ in pages)
    kinds = sorted((str(r.page_id), r.record_type, r.refers_to) for r in found)
    assert kinds == sorted([("1", "response", None), ("2", "response", None), ("2", "revisit", 2), ("3", "response", None),
                            ("4", "response", None), ("5", "revisit", 2), ("6", "response", None), ("7", "response", None),
                            ("8", "revisit", 7), ("9", "revisit", 2), ("None", "revisit", 2)], key=str)
    archives = os.listdir(f"{scratch}/archives")
    assert all(f"{a}.index" in archives for a in archives if a.endswith(".gz"))
    entries = [json.loads(line) for a in archives if a.endswith(".index") for line in open(f"{scratch}/archives/{a}")]
    assert len(entries) == len(pages)


def test_no_pages(spark, scratch):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), scratch).count() == 0
