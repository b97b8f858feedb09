"""WARC archives: writing pages, normalising whole-file gzip streams, and reading back by offset.

Crawlers often leave archives as one gzip stream over all records, which can
only be read from the start.  ``normalise`` inflates such a stream once,
rewrites every record as a gzip member of its own and writes a sidecar index
with each member's offset and length.  Files lie in a folder that all
executors share; rows between the steps hold names and digests only.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.tables import stored

PAYLOAD_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _join(headers: dict[str, str]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode("utf-8")


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    return b"WARC/1.1\r\n" + _join(headers | {"Content-Length": str(len(block))}) + b"\r\n" + block + b"\r\n\r\n"


def page_record(record_id: str, url: str | None, payload: bytes) -> bytes:
    """A response record with the page as an HTTP message."""
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{record_id}>"}
    if url:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    headers |= {"WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http;msgtype=response",
                "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}"}
    http = _join({"Content-Type": PAYLOAD_TYPE, "Content-Length": str(len(payload))})
    return record_bytes(headers, b"HTTP/1.1 200 OK\r\n" + http + b"\r\n" + payload)


def _headers(stream: BinaryIO) -> dict[str, str]:
    found = {}
    for line in iter(stream.readline, b"\r\n"):
        if not line:
            raise EOFError("archive ends inside a record header")
        name, _, value = line.decode("utf-8").partition(":")
        found[name] = value.strip()
    return found


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream, one at a time."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = _headers(stream)
        block = stream.read(int(headers.pop("Content-Length")))
        if stream.read(4) != b"\r\n\r\n":
            raise EOFError("archive ends inside a record")
        yield headers, block


def normalise(source: BinaryIO, target: BinaryIO, revisits: dict[int, str]) -> list[dict]:
    """Rewrite a gzip stream record by record; returns the index of the new members.

    ``revisits`` names, by record number, the record whose payload a record
    repeats; such records keep their headers and lose the payload.
    """
    index, offset = [], 0
    for number, (headers, block) in enumerate(records(gzip.GzipFile(fileobj=source))):
        if number in revisits:
            headers |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE,
                        "WARC-Refers-To": f"<urn:page:{revisits[number]}>"}
            block = block[:block.index(b"\r\n\r\n") + 4]
        member = gzip.compress(record_bytes(headers, block), 6, mtime=0)
        target.write(member)
        index.append({"id": headers["WARC-Record-ID"], "offset": offset, "length": len(member)})
        offset += len(member)
    return index


def _page_id(urn: str) -> str | None:
    value = urn.removeprefix("<urn:page:").removesuffix(">")
    return None if value == "none" else value


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_streams(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write each partition's pages as whole-file gzip archives below ``folder``.

    Returns one row per record: ``file, number, page_id, payload_bytes, payload_digest``.
    File names are new for every attempt, so a repeated task never touches the
    files of another, and only files of finished tasks are named in the result.
    """
    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _place(folder)
        store.create_dir(root, recursive=True)
        out, packer, name, written, number = None, None, "", 0, 0
        for frame in frames:
            rows = []
            for page_id, url, html in zip(frame["page_id"], frame["url"], frame["html"]):
                if out is None:
                    name, written, number = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, packer = store.open_output_stream(posixpath.join(root, name), compression=None), \
                        zlib.compressobj(6, zlib.DEFLATED, 31)
                payload = (html if isinstance(html, str) else "").encode("utf-8")
                record = page_record("none" if page_id is None else page_id,
                                     url if isinstance(url, str) else None, payload)
                out.write(packer.compress(record))
                rows.append((name, number, page_id, len(payload), hashlib.sha256(payload).hexdigest()))
                written, number = written + len(record), number + 1
                if written >= archive_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
            yield pd.DataFrame(rows, columns=["file", "number", "page_id", "payload_bytes", "payload_digest"])
        if out is not None:
            out.write(packer.flush())
            out.close()

    # Ids pass as text here and below: pandas would round large ones beside null ones.
    return pages.select(F.col("page_id").cast("string"), "url", "html").mapInPandas(
        write, "file string, number int, page_id string, payload_bytes long, payload_digest string"
    ).withColumn("page_id", F.col("page_id").cast("long"))


def repeated_payloads(written: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``written`` with ``refers_to`` and ``revisit``: of equal payloads the smallest ``page_id`` is the original.

    Payloads below ``least_bytes`` are never repeats.  Among repeated rows of
    one id the first written is the original; a null id comes last.
    """
    place = F.struct(F.col("page_id").isNull(), "page_id", "file", "number")
    originals = (written.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                 .agg(F.min(place).alias("first"), F.count("*").alias("times")).where(F.col("times") > 1))
    return written.join(originals, "payload_digest", "left").select(
        written["*"], F.col("first.page_id").alias("refers_to"),
        (F.col("first").isNotNull() & ((F.col("first.file") != F.col("file")) | (F.col("first.number") != F.col("number"))))
        .alias("revisit"))


def normalise_archives(written: DataFrame, source: str, target: str) -> DataFrame:
    """Normalise every archive named in ``written`` (see ``repeated_payloads``) from ``source`` to ``target``.

    Returns ``archive, n_records``; the index of ``x.warc.gz`` is ``x.warc.gz.index``, one JSON line per record.
    """
    def rewrite(frame: pd.DataFrame) -> pd.DataFrame:
        store, root = _place(source)
        _, out = _place(target)
        store.create_dir(out, recursive=True)
        repeats = frame[frame["revisit"]]
        revisits = {int(n): "none" if r is None else r
                    for n, r in zip(repeats["number"], repeats["refers_to"])}
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_input_stream(posixpath.join(root, frame["file"].iloc[0]), compression=None) as raw, \
                store.open_output_stream(posixpath.join(out, name), compression=None) as packed:
            index = normalise(raw, packed, revisits)
        with store.open_output_stream(posixpath.join(out, f"{name}.index")) as sidecar:
            sidecar.write("".join(json.dumps(entry) + "\n" for entry in index).encode("utf-8"))
        return pd.DataFrame({"archive": [name], "n_records": [len(index)]})

    # The rows are few bytes; without a fixed number of partitions all archives would go to one task.
    files = max(1, written.select("file").distinct().count())
    return (written.select("file", "number", "revisit", F.col("refers_to").cast("string")).repartition(files, "file").groupBy("file")
            .applyInPandas(rewrite, "archive string, n_records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read each record of the archives through its index entry, checking payloads against their digests."""
    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _place(folder)
        for name in (name for frame in frames for name in frame["archive"]):
            with store.open_input_stream(posixpath.join(root, f"{name}.index")) as sidecar:
                index = [json.loads(line) for line in sidecar.read().splitlines()]
            rows = []
            with store.open_input_file(posixpath.join(root, name)) as packed:
                for entry in index:
                    packed.seek(entry["offset"])
                    member = gzip.decompress(packed.read(entry["length"]))
                    start = member.index(b"\r\n\r\n") + 4
                    headers = dict(line.split(": ", 1) for line in member[:start - 4].decode("utf-8").split("\r\n")[1:])
                    http, _, payload = member[start:-4].partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    kind = headers["WARC-Type"]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: payload of {entry['id']} differs from its digest")
                    refers_to = _page_id(headers["WARC-Refers-To"]) if kind == "revisit" else None
                    rows.append((_page_id(headers["WARC-Record-ID"]), length, digest, kind, refers_to, name,
                                 entry["offset"]))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to", "archive", "offset"])

    return archives.select("archive").mapInPandas(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, "
              "archive string, offset long"
    ).withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as normalised archives below ``folder`` and read them back.

    A null page is an empty payload, an empty table gives no rows, and every
    repeated row has its own record.  Other columns are ignored.
    """
    written = stored(write_streams(pages, f"{folder}/streams"), "warc-written")
    archives = stored(normalise_archives(repeated_payloads(written), f"{folder}/streams", f"{folder}/archives"),
                      "warc-archives")
    return read_archives(archives.repartition(max(1, archives.count())), f"{folder}/archives")
