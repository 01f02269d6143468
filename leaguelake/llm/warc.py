"""Writing web pages to WARC archives, and reading them back.

Pages are range-sorted by id, so the archives hold them in order, and files are rolled
by compressed size. Headers and digests are made anew from the page. A payload that
occurs more than once is stored with the page of the largest id; the others become
revisit records that refer to it. Files get their names only when complete, and count
only once the manifest, written last, lists them. The same pages give the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.llm.common import table
from leaguelake.session import fresh_dir

#: Compressed size at which a file is closed, and the least payload that is stored once only.
FILE_BYTES = 64_000_000
LEAST_SHARED = 0
#: Pages carry no fetch time, and archives of the same pages shall be equal.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20


def record_id(page: int | str | None, sha1: str, copy: int = 0) -> str:
    """``page`` is the page's id, or its URL if it has none; ``copy`` numbers equal pages."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page!r}:{sha1}:{copy}')}>"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def target_uri(url: str | None, page_id: int | None, sha1: str) -> str:
    """The URL with what can't stand in a header percent-encoded; pages without one get a URN."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:sha1:{sha1}" if page_id is None else f"urn:page:{page_id}"


def warc_record(page_id: int | None, url: str | None, payload: bytes, sha1: str, copy: int, refers_to: int | None) -> bytes:
    """One gzip member. A revisit keeps the HTTP headers, and so the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(url if page_id is None else page_id, sha1, copy)}",
        f"WARC-Date: {DATE}", f"WARC-Target-URI: {target_uri(url, page_id, sha1)}",
        f"WARC-Payload-Digest: sha1:{sha1}", f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page_id is not None:
        headers.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_id(refers_to, sha1)}", f"X-Refers-To-Page-ID: {refers_to}", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(["WARC/1.1", *headers, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", 6, mtime=0)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if re.match(r"\w+:", folder) else f"file://{folder}")


def _writer(folder: str, file_bytes: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        out = name = own = None
        number = size = records = 0
        page, notes, seen = None, {}, Counter()
        for batch in batches:
            for row in batch.itertuples(index=False):
                if (row.page_id, row.spread) != page:
                    page, notes, seen = (row.page_id, row.spread), {}, Counter()
                if row.html is None:
                    notes[base64.b32encode(bytes.fromhex(row.digest)).decode()] = int(row.refers_to)
                    continue
                if out is None:
                    name = f"pages-{row.part:06d}-{number:04d}.warc.gz"
                    own = f"{root}/.{name}.{os.getpid()}"
                    out, size, records = store.open_output_stream(own, compression=None), 0, 0
                payload = row.html.encode("utf-8", "surrogatepass")
                sha1 = digest(payload)
                data = warc_record(None if row.page_id is None else int(row.page_id), row.url, payload, sha1, seen[sha1], notes.get(sha1))
                out.write(data)
                seen[sha1] += 1
                size, records = size + len(data), records + 1
                if size >= file_bytes:
                    out.close()
                    store.move(own, f"{root}/{name}")
                    yield pd.DataFrame({"file": [name], "records": records, "bytes": size})
                    out, number = None, number + 1
        if out is not None:
            out.close()
            store.move(own, f"{root}/{name}")
            yield pd.DataFrame({"file": [name], "records": records, "bytes": size})

    return write


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder`` and return the
    manifest: (file, records, bytes). NULL html is an empty payload. Every row gets
    a record. Rows without a page_id are responses that no revisit refers to, and so are
    further rows of the page that a payload is stored with."""
    spark = pages.sparkSession
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marks = source.filter("page_id IS NOT NULL").filter(F.octet_length("html") >= least_shared).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    last = marks.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).filter("n > 1")
    again = marks.join(last, "digest").filter("page_id < last").select("page_id", "digest", F.col("last").alias("refers_to"))
    # Notes say which payloads of a page are revisits. They are sorted right before its rows, so pages are shuffled once.
    both = source.unionByName(again.distinct(), allowMissingColumns=True)
    # Rows without a page_id are spread over the files.
    both = both.withColumn("spread", F.when(F.col("page_id").isNull(), F.xxhash64("url", "html")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = both.repartitionByRange(tasks, "page_id", "spread").sortWithinPartitions(
        "page_id", "spread", F.col("refers_to").asc_nulls_last(), "url", "html")
    # As strings, since pandas turns whole numbers with NULLs among them into floats.
    ordered.withColumns({c: F.col(c).cast("string") for c in ("page_id", "spread", "refers_to")}).withColumn("part", F.spark_partition_id()).mapInPandas(
        _writer(folder, file_bytes), "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an opened archive."""
    data = gzip.GzipFile(fileobj=stream)
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        headers = {}
        while (line := data.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode("utf-8", "surrogatepass")
        block = data.read(int(headers["content-length"]))
        data.read(4)
        yield headers, block


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row a record: page_id, payload_bytes, payload_digest, record_type, refers_to,
    url and html, the last NULL for revisits. Responses whose payload doesn't have the
    stated digest fail the job."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)

        def rows(records: list[tuple[dict[str, str], bytes]]) -> pd.DataFrame:
            out = []
            for headers, block in records:
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                stated = headers["warc-payload-digest"].removeprefix("sha1:")
                kind = headers["warc-type"]
                if kind == "response" and digest(payload) != stated:
                    raise ValueError(f"record {headers['warc-record-id']}: payload and digest differ")
                page, refers = (int(x) if (x := headers.get(name)) else None for name in ("x-page-id", "x-refers-to-page-id"))
                out.append((page, length, stated, kind, refers, headers["warc-target-uri"],
                            payload.decode("utf-8", "surrogatepass") if kind == "response" else None))
            frame = pd.DataFrame(out, dtype=object, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"])
            return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for file in batch["file"]:
                with store.open_input_stream(f"{root}/{file}", compression=None, buffer_size=READ_BYTES) as stream:
                    held, size = [], 0
                    for record in read_records(stream):
                        held.append(record)
                        size += len(record[1])
                        if size >= 8 * READ_BYTES or len(held) >= 5000:
                            yield rows(held)
                            held, size = [], 0
                    if held:
                        yield rows(held)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    # A stated number of tasks, since Spark would read the few bytes of file names in one.
    files = files.repartition(max(1, min(files.count(), 8 * spark.sparkContext.defaultParallelism)))
    return files.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all of ``pages`` and describe each page's record as read back."""
    folder = fresh_dir(spark, "warc")
    write_archive(table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).drop("url", "html")
