"""Web archives: write pages as WARC records, and read archives back safely in parallel.

An archive has no index. A reader that starts in the middle can only look for the words that
open a record, and these may also stand inside a page. Here every such place is a candidate.
Each candidate's length field says where the next record would start, and only candidates
that this chain reaches from the start of the file are records. The chain is followed by
pointer jumping: every place learns its successor's successor, so that a file with n
candidates takes log n steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.llm.storage import stored

MAGIC, BREAK = "WARC/1.1\r\n", "\r\n\r\n"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Characters that some reader takes for the end of a header line.
_LINE_ENDS = "\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as archives give it: 5 hex digits make 4 base32 digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def one_line(url: Column) -> Column:
    """An address as a header can hold it: characters that end lines are percent-encoded, a null is empty."""
    url = F.coalesce(url, F.lit(""))
    for c in _LINE_ENDS:
        url = F.replace(url, F.lit(c), F.lit("".join(f"%{b:02X}" for b in c.encode())))
    return url


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write a record for each row of pages (page_id, url, html) to archives in the new folder path.

    Of pages with equal payloads of at least min_revisit_bytes, the one with the largest
    page_id is a response; the others are revisits that refer to it and hold no payload. Rows
    that repeat its page_id are responses too. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", one_line(F.col("url")).alias("url"), payload.alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.encode("html", "UTF-8")))
    # Only digests that occur more than once matter; there are few of them, or the planner shuffles.
    same = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("first"), F.count("page_id").alias("ids"), F.count("*").alias("n"))
    same = stored(same.where("n > 1 and (first < original or ids < n)").select("digest", "original"), "repeated-payloads")
    known = rows.join(same, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name("page_id")), field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url")), F.when(revisit, field("WARC-Refers-To", name("original"))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    # Spark's text writer puts the break after each record and commits whole files only.
    known.select(record.alias("value")).write.option("lineSep", BREAK).option("maxRecordsPerFile", records_per_file).text(path)


def _chained(file: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one file that no chain of records from its start reaches."""
    file = file.sort_values("start")
    start = file["start"].to_numpy()
    n = len(start)
    to = np.minimum(np.searchsorted(start, file["next"].to_numpy()), n - 1)
    to = np.r_[np.where(start[to] == file["next"].to_numpy(), to, n), n]
    reached = np.zeros(n + 1, bool)
    reached[0] = start[0] == 0
    for _ in range(n.bit_length()):
        reached[to[reached]] = True
        to = to[to]
    return pd.DataFrame({"file": [file["file"].iloc[0]], "inside": [start[~reached[:n]].tolist()]})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed archives in path: file, header and payload (binary).

    A file that doesn't begin with a record has none.
    A last record that was cut off has the bytes that are there.
    """
    opening = len(MAGIC)
    pieces = (spark.read.option("lineSep", MAGIC).text(path)
              .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("row")))
    before = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    header = F.substring_index("value", BREAK, 1)
    length = F.regexp_extract(header, r"(?dim)^Content-Length:[ \t]*(\d+)", 1).try_cast("long")

    def placed(some: DataFrame, *columns: Column | str) -> DataFrame:
        sized = some.select("file", "block", "row", (F.octet_length("value") + opening).alias("size"), *columns)
        # What precedes the first opening is no record.
        return sized.withColumn("start", F.sum("size").over(before) - opening).where("start is not null")

    # Only lengths are read here; files are bounded by what an archive holds.
    ends = placed(pieces, (F.octet_length(header) + length + opening + 2 * len(BREAK)).alias("length"))
    ends = ends.select("file", "start", F.coalesce(F.col("start") + F.col("length"), F.lit(-1)).alias("next"))
    chains = stored(ends.groupBy("file").applyInPandas(_chained, "file string, inside array<long>"), "record-chains")
    # Where all openings are records, each piece but the empty first one is a record already.
    intact = pieces.join(chains.where(F.size("inside") == 0).select("file"), "file").where("value <> ''").select("file", "value")
    torn = placed(pieces.join(chains.where(F.size("inside") > 0), "file"), "value", "inside").withColumn(
        "record", F.max(F.when(~F.array_contains("inside", F.col("start")), F.col("start"))).over(
            Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, 0)))
    # Openings inside a payload cut it into pieces; they are put back between them.
    pieces_of = F.sort_array(F.collect_list(F.struct("start", "value")))
    value = F.array_join(F.transform(pieces_of, lambda p: p["value"]), MAGIC)
    mended = torn.where("record is not null").groupBy("file", "record").agg(value.alias("value")).drop("record")
    found = intact.unionByName(mended)
    size = F.octet_length(header) + len(BREAK)
    payload = F.expr("substring(cast(value as binary), cast(size + 1 as int), cast(length as int))")
    return (found.withColumns({"header": header, "size": size, "length": length})
            .select("file", "header", payload.alias("payload")))


def header_field(name: str) -> Column:
    """The value of a record's header field; null if it has none."""
    value = F.regexp_extract("header", rf"(?dim)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def record_summary(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of each record that write_archives wrote.

    For a revisit, size and digest are those of the payload it refers to.
    """
    page = lambda name: F.regexp_extract(header_field(name), r"<urn:page:(.*)>", 1).try_cast("long")
    own = stored(records.select(
        page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("bytes"),
        F.when(header_field("WARC-Type") == "revisit", F.substring_index(header_field("WARC-Payload-Digest"), ":", -1))
        .otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to")), "records")
    full = own.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("bytes").alias("full"))
    revisited = own.where("record_type = 'revisit'").join(full, "payload_digest", "left").withColumn("bytes", F.col("full"))
    return own.where("record_type <> 'revisit'").unionByName(revisited.drop("full")).select(
        "page_id", F.col("bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
