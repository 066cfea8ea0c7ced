"""WARC archives: a writer that stores repeated payloads once, and a reader that splits files.

Every record is its own gzip member.  A reading task takes a byte range,
looks for gzip magic, accepts a member only if it decodes to a WARC header,
and reads every record that starts inside its range to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.files import attempt_name, storage

MAGIC = b"\x1f\x8b\x08"
DATE = "2025-01-01T00:00:00Z"
_CHUNK = 1 << 20


def _record(page_id, url, html, refers_to) -> bytes:
    """One gzip member; a revisit keeps the HTTP header and the digest, but not the payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new ``folder``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id is a response and the others revisit it.  A null
    html is an empty payload.  A row without a page_id is always a response.
    Rows that repeat
    a page_id are records of their own.  Returns the archives: ``path`` and
    ``size``.
    """

    def write(batches):
        store, path = storage(f"{folder}/archives")
        store.create_dir(path, recursive=True)
        name, size = attempt_name(".warc.gz"), 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    record = _record(*row)
                    out.write(record)
                    size += len(record)
        yield pa.RecordBatch.from_pydict({"path": [name], "size": [size]})

    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(F.encode(payload, "UTF-8")).alias("digest"), F.octet_length(payload).alias("bytes"))
    repeated = (
        rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers_to = F.when((F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("kept")), F.col("kept"))
    (
        rows.join(repeated, "digest", "left")
        .select("page_id", "url", "html", refers_to.alias("refers_to"))
        .mapInArrow(write, "path string, size long")
        .write.parquet(f"{folder}/list")
    )
    return pages.sparkSession.read.parquet(f"{folder}/list")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields below the first line, with names in lower case."""
    pairs = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _number(text: str | None) -> int | None:
    """A 64-bit whole number, or None for any other text."""
    found = int(text) if text and re.fullmatch("-?[0-9]{1,19}", text) else None
    return found if found is not None and -(2**63) <= found < 2**63 else None


def _parsed(record: bytes) -> dict | None:
    """Fields of a decoded record; None if it is neither a response nor a revisit."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    length = _number(fields.get("content-length"))
    http, _, payload = (body if length is None else body[: max(length, 0)]).partition(b"\r\n\r\n")
    page = lambda name: _number(fields.get(name, "").removeprefix("<urn:page:").removesuffix(">"))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = _number(_fields(http).get("content-length"))
    if fields["warc-type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "page_id": page("warc-record-id"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def _member(file, at: int) -> tuple[bytes, int] | None:
    """The whole gzip member that starts at ``at`` and its end, if it decodes to a WARC record."""
    unpack, out, place, checked = zlib.decompressobj(31), [], at, False
    while not unpack.eof:
        chunk = file.read_at(_CHUNK if checked else 4096, place)
        if not chunk:
            return None
        try:
            out.append(unpack.decompress(chunk))
        except zlib.error:
            return None
        place += len(chunk)
        if not checked and (start := b"".join(out)[:5]):
            if not b"WARC/".startswith(start):
                return None
            checked = len(start) == 5
    return (b"".join(out), place - len(unpack.unused_data)) if checked else None


def records_in(file, start: int, end: int):
    """Decoded records of the members that start in [start, end)."""
    at, size = start, file.size()
    while at < min(end, size):
        if found := _member(file, at):
            yield found[0]
            at = found[1]
            continue
        at += 1
        while at < min(end, size):
            # Magic may begin on the chunk's last bytes, so chunks overlap.
            seen = file.read_at(min(_CHUNK, end - at) + len(MAGIC) - 1, at).find(MAGIC)
            if seen >= 0:
                at += seen
                break
            at += _CHUNK
        else:
            return


def read_archives(spark: SparkSession, folder: str, archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """A row per response and revisit in the ``archives`` (``path`` in the folder, ``size``).

    Tasks read ranges of ``split_bytes`` each.  Records of other types are
    passed over.  ``page_id`` and ``refers_to`` are null where another writer
    made the record; ``record_id`` holds its own id.
    """

    def read(batches):
        store, path = storage(f"{folder}/archives")
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{path}/{name}") as file:
                    rows, held = [], 0
                    for record in records_in(file, start, start + split_bytes):
                        if row := _parsed(record):
                            rows.append(row)
                            held += len(record)
                        if held > 8 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    ranges = archives.where("size > 0").select("path", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)")).alias("start"))
    # A number of tasks of our own: by its size Spark would put this short list into one.
    tasks = archives.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0] or 1
    return ranges.repartition(int(tasks), "path", "start").mapInArrow(
        read, "page_id long, record_id string, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )
