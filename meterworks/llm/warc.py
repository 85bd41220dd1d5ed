"""Web archives (WARC 1.1): writing pages as compressed records and reading them in parallel.

Every record is a gzip member of its own. A reading task scans its range of bytes for the
start of a member, takes it for one only if it decodes to a record header, and then owns
every record that starts in the range, even if the record ends beyond it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.storage import create, open_at
from meterworks.session import cut_lineage, scratch_dir

#: Payloads under this many bytes are stored anew each time.
LEAST_SHARED = 1000
#: Bytes of an archive that one reading task scans, and that are read at a time.
RANGE, BLOCK = 16 << 20, 1 << 18
_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]+\r\n)+\r\n")
FIELDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def with_revisits(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(id, url, payload, refers_to)``: where a page's payload equals that of others and has
    at least :data:`LEAST_SHARED` bytes, the page that holds it, which is the one with the
    largest id; null for that page itself. A null payload is empty. Pages without an id
    refer to others but are never referred to."""
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= LEAST_SHARED, F.sha2("payload", 256)))
    shared = (rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "holder"))
    refers = F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder"))
    return rows.join(shared, "digest", "left").select("id", "url", "payload", refers.alias("refers_to"))


def _page_uri(id: object) -> str:
    return "urn:page:" + ("" if pd.isna(id) else quote(str(id), safe=""))


def record(id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record, not yet compressed. A revisit has the response's headers but no payload."""
    revisit = not pd.isna(refers_to)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_page_uri(id)}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=";/?:@&=+$,#%[]!*'()") if isinstance(url, str) else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": _PROFILE if revisit else None, "WARC-Refers-To": f"<{_page_uri(refers_to)}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, captured: dt.datetime | None = None) -> DataFrame:
    """Writes pages from :func:`with_revisits` to archives in a shared folder, one for each
    task, and returns ``(path, bytes, records)`` for each archive."""
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file = None
        written = records = 0
        for batch in batches:
            if file is None and len(batch):
                path, file = create(folder, ".warc.gz")
            for row in zip(batch["id"], batch["url"], batch["payload"], batch["refers_to"]):
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(record(*row, date)) + packer.flush()
                file.write(member)
                written, records = written + len(member), records + 1
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [path], "bytes": [written], "records": [records]})

    texts = pages.select(F.col("id").cast("string").alias("id"), "url", "payload", F.col("refers_to").cast("string").alias("refers_to"))
    return cut_lineage(texts.mapInPandas(save, "path string, bytes long, records long"))


def member_at(file, start: int, size: int) -> tuple[bytes, int] | None:
    """The decoded gzip member that starts at ``start``, if it is a whole record, and where it
    ends. Gives up at the first bytes that can't be a record's."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], start
    try:
        while not unpacker.eof and at < size:
            data = file.read_at(min(BLOCK, size - at), at)
            at += len(data)
            parts.append(unpacker.decompress(data))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    whole = b"".join(parts)
    return (whole, at - len(unpacker.unused_data)) if unpacker.eof and _HEADER.match(whole) else None


def parsed(data: bytes) -> tuple:
    """The values of :data:`FIELDS` of one record."""
    head = _HEADER.match(data).end()
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in data[:head].decode("utf-8", "replace").split("\r\n")[1:])}
    block = data[head:head + int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
            fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            base64.b32decode(digest).hex() if digest else None, int(length[1]) if length else len(payload), None if revisit else payload)


def records_in(path: str, start: int, end: int, size: int) -> Iterator[tuple]:
    """The records of an archive that start in the bytes from ``start`` up to ``end``."""
    with open_at(path) as file:
        at, in_step = start, False
        while at < end:
            found = member_at(file, at, size) if in_step else None
            if found is None:  # look for the next start
                in_step = False
                window = file.read_at(min(BLOCK, size - at), at)
                offset = window.find(_MAGIC)
                if offset < 0:
                    at += max(1, len(window) - len(_MAGIC) + 1)
                    continue
                at += offset
                found = member_at(file, at, size) if at < end else None
                if found is None:
                    at += 1
                    continue
            yield parsed(found[0])
            at, in_step = found[1], True


def read(archives: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """All records of archives ``(path, bytes)`` as :data:`FIELDS`, in parallel also within an
    archive. For revisits, digest and size are those of the payload they stand for."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = archives.where("bytes > 0").select("path", "bytes", starts.alias("start"))
    ranges = ranges.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path", "start")  # few bytes, much work

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in FIELDS.split(", ")]
        for batch in batches:
            for path, size, start in zip(batch["path"], batch["bytes"], batch["start"]):
                rows, held = [], 0
                for row in records_in(path, int(start), min(int(start) + range_bytes, int(size)), int(size)):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > RANGE:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return ranges.mapInPandas(load, FIELDS)


def archived(spark: SparkSession, pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html",
             folder: str | None = None) -> DataFrame:
    """Writes ``pages`` to archives in ``folder`` (else in a new one under the shared
    checkpoint folder) and returns the records read back, each with its ``page_id`` and, for
    a revisit, the ``page_id`` of the response it refers to as ``refers_to``."""
    kind = pages.schema[id].dataType
    records = read(write(with_revisits(pages, id, url, html), folder or scratch_dir(spark, "warc")))

    def page(uri: str):
        return F.nullif(F.url_decode(F.substring_index(uri, ":", -1)), F.lit("")).cast(kind)

    return records.withColumn("page_id", page("record_id")).withColumn("refers_to", page("refers_to"))
