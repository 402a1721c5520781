"""Fixity audit of archive replicas with Merkle trees over offset ranges.

Every WARC record is hashed where it lies. The hashes of a file's records, in
the order of their offsets, are combined by offset ranges, these by wider
ranges, up to one root for each file. Replicas are compared from the roots
down, and only ranges that differ are opened, so that finding a damaged record
reads a few rows of each level. A lost or added record moves all that follow it;
the opened records are therefore aligned by their hashes before they are judged.
"""

from __future__ import annotations

import gzip
import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outpace.llm.tables import written

# Bytes of an archive under one lowest range, and ranges under each range above.
RANGE_BYTES = 1 << 16
FAN_OUT = 16


def warc_record(uri: Column, date: Column, content: Column) -> Column:
    """A WARC 1.1 resource record for ``content``; nulls give an empty URI and no content."""
    content = F.coalesce(content, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
        F.lit("\r\nWARC-Date: "), date, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(content).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head, content, F.lit("\r\n\r\n")).cast("binary")


def _split_records(data: bytes):
    at = 0
    while at < len(data):
        body = data.find(b"\r\n\r\n", at)
        fields = dict(line.split(b":", 1) for line in data[at:body].lower().split(b"\r\n")[1:] if b":" in line) if body >= 0 else {}
        length = fields.get(b"content-length", b"").strip()
        # without a readable header, the rest of the file is one record
        end = min(body + 4 + int(length) + 4, len(data)) if length.isdigit() else len(data)
        yield at, data[at:end]
        at = end


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files (plain or gzip) as file, position (offset in the unpacked file) and record.

    A file is read by one task and has to stay below 2 GB unpacked, the limit of a value in Spark.
    """

    def split(batches):
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                for at, record in _split_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    yield pa.RecordBatch.from_pydict({"file": [name.rpartition("/")[2]], "position": [at], "record": [record]})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split, "file string, position long, record binary")


def _leaves(records: DataFrame, replica: str) -> DataFrame:
    """Offset, length and hash of each record, by its place in the file."""
    hashed = records.select(
        F.lit(replica).alias("replica"), "file", "position",
        F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("length"),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"),
    )
    before = Window.partitionBy("file").orderBy("position", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _combine(nodes: DataFrame, place: Column) -> DataFrame:
    """Hash of the nodes below each range, in order; a range holds a bounded number of them."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "digest")))
    lines = F.transform(ordered, lambda n: F.concat_ws(":", n["place"].cast("string"), n["digest"]))
    grouped = nodes.groupBy("replica", "file", place.alias("range")).agg(F.sha2(F.array_join(lines, "\n"), 256).alias("digest"))
    return grouped.withColumnRenamed("range", "place")


def _differing(nodes: DataFrame) -> DataFrame:
    """Ranges whose hash is not the same in both replicas."""
    sides = []
    for replica in ("original", "copy"):
        sides.append(nodes.filter(F.col("replica") == replica).select("file", "place", F.col("digest").alias(f"{replica}_digest")))
    return sides[0].join(sides[1], ["file", "place"], "full").filter(~F.col("original_digest").eqNullSafe(F.col("copy_digest")))


def _between_anchors(opened: DataFrame) -> DataFrame:
    """The opened records of both replicas that lie between two records found once in each: file, original, copy.

    Such records stand for themselves wherever they have moved, so each stretch between them is judged alone.
    """
    same = Window.partitionBy("file", "digest")
    times = [F.count(F.when(F.col("replica") == replica, 1)).over(same) == 1 for replica in ("original", "copy")]
    so_far = Window.partitionBy("file", "replica").orderBy("offset", "position", "digest")
    rows = opened.withColumn("anchor", times[0] & times[1]).withColumn("stretch", F.sum(F.col("anchor").cast("int")).over(so_far))
    record = F.struct("offset", "position", "digest")
    sides = [F.sort_array(F.collect_list(F.when(F.col("replica") == replica, record))).alias(replica) for replica in ("original", "copy")]
    return rows.filter(~F.col("anchor")).groupBy("file", "stretch").agg(*sides).drop("stretch")


def stretch_findings(original: list, copy: list) -> list[tuple]:
    """(offset, finding, original_position, copy_position) for two stretches of records.

    What is equal at the beginning and at the end is left out. The rest is taken in pairs as changed, and
    what has no partner as missing or extra.
    """
    begin, most = 0, min(len(original), len(copy))
    while begin < most and original[begin]["digest"] == copy[begin]["digest"]:
        begin += 1
    end = 0
    while end < most - begin and original[-1 - end]["digest"] == copy[-1 - end]["digest"]:
        end += 1
    found = []
    for one, other in itertools.zip_longest(original[begin : len(original) - end], copy[begin : len(copy) - end]):
        if one is None:
            found.append((other["offset"], "extra", None, other["position"]))
        elif other is None:
            found.append((one["offset"], "missing", one["position"], None))
        elif one["digest"] != other["digest"]:
            found.append((one["offset"], "changed", one["position"], other["position"]))
    return found


def _judge(batches):
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("file", "original", "copy")))
        found = [(file, *finding) for file, original, copy in rows for finding in stretch_findings(original, copy)]
        if found:
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*found), (batch.column("file").type, pa.int64(), pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["file", "offset", "finding", "original_position", "copy_position"])


def audit_replicas(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Damaged records: file, offset, finding and the record's position in either replica.

    Both tables hold file, position and record; records of a file follow one another by position. The
    finding is ``changed`` (also in length), ``missing`` (from the copy) or ``extra`` (only there). Damages
    are told apart where a record that occurs once lies between them; of equal records in a row, the last
    counts as the lost one. Null records are empty; repeated ones are records of their own. Other columns
    are not read. Equal replicas, and two empty tables, give no rows.
    """
    leaves = written(_leaves(original, "original").unionByName(_leaves(copy, "copy")), "fixity_records")
    end = leaves.agg(F.max(F.col("offset") + F.col("length"))).first()[0] or 0
    by_offset = leaves.withColumnRenamed("offset", "place")
    levels = [written(_combine(by_offset, F.floor(F.col("place") / RANGE_BYTES)), "fixity_ranges")]
    width = RANGE_BYTES
    while width < end:
        width *= FAN_OUT
        levels.append(written(_combine(levels[-1], F.floor(F.col("place") / FAN_OUT)), "fixity_ranges"))
    suspect = _differing(levels.pop()).select("file", F.col("place").alias("above"))
    for level in reversed(levels):
        below = level.withColumn("above", F.floor(F.col("place") / FAN_OUT)).join(written(suspect, "fixity_suspects"), ["file", "above"], "left_semi")
        suspect = _differing(below).select("file", F.col("place").alias("above"))
    opened = leaves.withColumn("above", F.floor(F.col("offset") / RANGE_BYTES)).join(written(suspect, "fixity_suspects"), ["file", "above"], "left_semi")
    kind = leaves.schema["file"].dataType.simpleString()
    schema = f"file {kind}, offset long, finding string, original_position long, copy_position long"
    return _between_anchors(opened).mapInArrow(_judge, schema)
