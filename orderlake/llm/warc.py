"""Write web pages to WARC archives and read archives of any size back, in parallel and without trusting their payloads.

An archive is cut at every place where a record could begin. Each candidate names its
successor: the offset that its own header gives for the next record. Pointer jumping from the start
of each file then doubles the known chain in every round. Candidates that are never reached
are text inside a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.plans.lake import new_run_folder, shared_root

MAGIC = "WARC/1.0\r\n"
RECORDS_PER_FILE = 4096
SMALL = 100_000  # rows of keys that are broadcast; more are joined by a shuffle
_GAP = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it: five bits a letter, so ten hex digits make eight letters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page as text files of whole records under ``path``.

    ``pages`` needs (page_id, url, html); other columns are ignored. The payload is the html in UTF-8, null
    as empty. Of pages with equal payloads, the one with the largest page_id is a response; the others are
    revisit records, which name it and carry no payload. A null page_id counts as the smallest; its record has a random id and no page number,
    and is a response if no page with a page_id has its payload. Control characters and blanks in a url are escaped, and a null url is empty.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload"))).withColumn("bytes", F.length("payload"))
    digests = pages.select("page_id", "digest", "bytes")
    repeated = digests.groupBy("digest", "bytes").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (digests.join(repeated, ["digest", "bytes"]).where(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")))
                .select(F.col("page_id").alias("of_page"), F.col("digest").alias("of_digest"), F.col("bytes").alias("of_bytes"), F.col("first").alias("refers_to")).distinct().checkpoint())
    if revisits.count() <= SMALL:  # payloads then stay where they are
        revisits = F.broadcast(revisits)
    http = F.concat(F.lit(_HTTP), F.length("payload").cast("string"), F.lit(_GAP))
    kept = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">\r\n"))
    fields = F.concat(
        F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), F.coalesce(name(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">\r\n"))),
        F.coalesce(F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to"))), F.lit("")),
        F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.length(http.cast("binary")) + F.length(kept)).cast("string"), F.lit(_GAP))
    record = F.concat(F.lit(MAGIC), fields, http, kept.cast("string"))
    # the line separator is the gap that ends a record
    same = F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("digest") == F.col("of_digest")) & (F.col("bytes") == F.col("of_bytes"))
    (pages.join(revisits, same, "left").select(record.alias("value"))
     .write.option("lineSep", _GAP).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic up to the next, in file order: (file, block, nth, body)."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("nth"), F.col("value").cast("binary").alias("body"))


def _number(header: Column, field: str) -> Column:
    return F.regexp_extract(header, rf"(?:^|\r\n){field}: *(\d+)", 1).try_cast("long")


def _parsed(records: DataFrame) -> DataFrame:
    """Split each body into its header, the length that it declares, and the parts of its HTTP message."""
    gap = len(_GAP)
    return (records.withColumn("header", F.substring_index(F.col("body").cast("string"), _GAP, 1))
            .withColumn("declared", F.octet_length("header") + gap + _number(F.col("header"), "Content-Length"))
            .withColumn("message", F.expr(f"substring(body, octet_length(header) + {gap + 1}, int(declared - octet_length(header) - {gap}))"))
            .withColumn("http", F.substring_index(F.col("message").cast("string"), _GAP, 1))
            .withColumn("payload", F.expr(f"substring(message, octet_length(http) + {gap + 1})"))
            .withColumn("payload_bytes", F.length("payload").cast("long")).withColumn("digest", payload_digest(F.col("payload"))))


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (file, at, successor, ...) that a chain of successors from the start of their file reaches.

    Candidates that simply follow one another count as one run, so rounds depend on how many false
    records interrupt a file, not on how many records it has.
    """
    in_file = Window.partitionBy("file").orderBy("at")
    links = candidates.withColumn("next", F.lead("at").over(in_file)).withColumn("follows", F.lag("successor").over(in_file) == F.col("at"))
    landings = links.where("successor != next").select("file", F.col("successor").alias("at"), F.lit(True).alias("landing")).distinct()
    starts = F.coalesce("landing", F.lit(False)) | ~F.coalesce("follows", F.lit(False))
    runs = links.join(landings, ["file", "at"], "left").withColumn("run", F.max(F.when(starts, F.col("at"))).over(in_file)).drop("next", "follows", "landing").checkpoint()
    jumps = runs.groupBy("file", "run").agg(F.max_by("successor", "at").alias("to"))
    reached = runs.where("run = 0").select("file", "run").distinct()
    jumps = jumps.join(jumps.select("file", F.col("run").alias("to")), ["file", "to"], "left_semi").select("file", "run", "to").checkpoint()
    known = reached.count()
    while True:
        onward = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = reached.unionByName(onward).distinct().checkpoint()
        count = reached.count()
        if count == known:
            break
        known = count
        further = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("end"))
        jumps = jumps.join(further, ["file", "to"]).select("file", "run", F.col("end").alias("to")).checkpoint()
    return runs.join(reached, ["file", "run"], "left_semi")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are of the full payload, also for revisit records, which state them. Without any archive there are no rows.
    """
    shared_root(spark)
    fields = ["header", "http", "payload_bytes", "digest"]
    place = ["file", "block", "nth"]
    parsed = _parsed(_candidates(spark, path)).select(*place, *fields, "declared", F.length("body").alias("size"))
    before = F.sum(F.col("size") + len(MAGIC)).over(Window.partitionBy("file").orderBy("block", "nth"))
    candidates = (parsed.withColumn("at", before - F.col("size") - 2 * len(MAGIC)).where("at >= 0")
                  .withColumn("successor", F.col("at") + len(MAGIC) + F.col("declared") + len(_GAP)).checkpoint())
    records = _reachable(candidates).checkpoint()

    # a magic inside a payload cuts it: put the pieces together again
    cut = F.col("size") != F.col("declared") + len(_GAP)
    spans = records.where(cut).select("file", F.col("at").alias("record"), F.col("successor").alias("end"))
    pieces = candidates.join(spans, "file").where("at >= record and at < end").select(*place, "record", "at").checkpoint()
    n_pieces = pieces.count()
    if n_pieces:
        if n_pieces <= SMALL:
            pieces = F.broadcast(pieces)
        whole = (_candidates(spark, path).join(pieces, place).groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "body"))).alias("pieces"))
                 .select(F.array_join(F.transform("pieces", lambda x: x["body"].cast("string")), MAGIC).cast("binary").alias("body")))
        records = records.where(~cut).select(*fields).unionByName(_parsed(whole).select(*fields))
    field = lambda name, pattern: F.regexp_extract("header", rf"(?:^|\r\n){name}: *{pattern}", 1)
    revisit = field("WARC-Type", r"(\w+)") == "revisit"
    return records.select(
        field("WARC-Record-ID", "<urn:page:(-?\\d+)>").try_cast("long").alias("page_id"),
        F.when(revisit, _number(F.col("http"), "Content-Length")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, field("WARC-Payload-Digest", "sha1:(\\w+)")).otherwise(F.col("digest")).alias("payload_digest"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?\\d+)>").try_cast("long").alias("refers_to"))


def archive(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a new folder of the session's shared folder and read them back."""
    path = new_run_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
