"""Remove every string of 200 bytes or more that also stands elsewhere in the corpus.

Repeats are found in suffix arrays. So that no array must hold the whole corpus, strings
are dealt out by content: of all 48-byte grams in a 200-byte string, the one with the
least hash says where the string belongs, so equal strings always meet. A first pass
counts these grams; only strings whose gram occurs twice can repeat, and a second pass
cuts out the pieces of text that hold them. Each different piece is sorted once, however
many documents hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.suffix_sorting import sorted_suffixes
from terrace.llm.words import prefix_hashes, signed, span_hashes, stored, text_slices

LENGTH = 200
GRAM = 48
FILTER_BITS = 26
SHARD_BYTES = 1 << 21
GROUP_BYTES = 1 << 25


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) of each width values in a row."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values if step == width else pick(values[:step - width], values[width - step:])


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each gram, least gram hash of each string, and which strings lie within one row."""
    n = len(data)
    starts = np.arange(n - GRAM + 1)
    grams = span_hashes(prefix_hashes(data), starts, starts + GRAM)
    least = _slide(grams, LENGTH - GRAM + 1, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    return grams, least, starts[:len(least)] + LENGTH <= ends


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) for the grams that are the least of some string: how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                if len(data) < LENGTH:
                    continue
                grams, least, whole = _grams(data, offsets)
                width = LENGTH - GRAM + 1
                around = np.pad(np.where(whole, least, 0), width - 1)
                gram, n = np.unique(grams[grams == _slide(around, width, np.maximum)], return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(gram), pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _repeated_grams(texts: DataFrame):
    """A broadcast bit set (8 MB, whatever the corpus) of the last bits of grams that occur twice."""
    low = F.col("gram").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (count_grams(texts).where("n > 1").select(F.shiftright(low, 6).alias("word"), F.expr("shiftleft(1L, cast(gram & 63 AS int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return texts.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def cut_pieces(texts: DataFrame, repeated) -> DataFrame:
    """Runs of strings with the same least gram, where that gram is in repeated.

    Returns text_key, first (start of the run), starts (strings in it), gram, piece_id (a
    digest of its bytes) and piece, NULL where the task has given the same bytes before.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                if len(data) < LENGTH:
                    continue
                _, least, whole = _grams(data, offsets)
                parted = np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1]), [True]])
                edges = np.flatnonzero(parted)
                first, last = edges[:-1], edges[1:]
                low = least[first] & np.uint64((1 << FILTER_BITS) - 1)
                keep = whole[first] & (repeated.value[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63)) & np.uint64(1) > 0)
                first, last = first[keep], last[keep]
                row = np.searchsorted(offsets, first, "right") - 1
                ids, pieces, whole_text = [], [], data.tobytes()
                for start, end in zip(first, last + LENGTH - 1):
                    piece = whole_text[start:end]
                    ids.append(hashlib.blake2b(piece, digest_size=16).digest())
                    pieces.append(None if ids[-1] in given else piece)
                    given.add(ids[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("text_key").take(pa.array(row)), pa.array(first - offsets[row]), pa.array(last - first),
                     signed(least[first]), pa.array(ids, pa.binary()), pa.array(pieces, pa.binary())],
                    ["text_key", "first", "starts", "gram", "piece_id", "piece"])

    return texts.select("text_key", "text").mapInArrow(
        cut, "text_key long, first long, starts long, gram long, piece_id binary, piece binary")


def repeated_starts(pieces: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated strings in pieces (piece_id, piece, copies), from one suffix array.

    A string repeats if its piece has copies, or if it shares LENGTH bytes with a neighbour
    in the array. Returns piece_id, start and end of each run.
    """
    sizes = pieces["piece"].map(len).to_numpy()
    text = np.frombuffer(b"".join(p + b"\xff" for p in pieces["piece"]) + b"\xfe", np.uint8) + np.uint8(2)
    begins = np.cumsum(sizes + 1) - sizes - 1
    repeats = np.zeros(len(text), bool)
    previous = -1
    for at, common in sorted_suffixes(text, LENGTH):
        alike = common >= LENGTH
        repeats[at[alike]] = True
        repeats[np.concatenate([[previous], at[:-1]])[alike]] = True
        previous = at[-1]
    copied = np.repeat(pieces["copies"].to_numpy() > 1, sizes + 1)
    within = np.arange(len(text) - 1) - np.repeat(begins, sizes + 1)
    repeats = (repeats[:-1] | copied) & (within + LENGTH <= np.repeat(sizes, sizes + 1))
    edges = np.flatnonzero(np.diff(repeats.astype(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    piece = np.searchsorted(begins, start, "right") - 1
    return pd.DataFrame({"piece_id": pieces["piece_id"].to_numpy()[piece], "start": start - begins[piece], "end": end - begins[piece]})


def single_strings(pieces: DataFrame) -> DataFrame:
    """(piece_id, copies, shift, string_id, string): each string of pieces (piece_id, piece, copies, starts)."""
    string = F.col("piece").substr(F.col("shift").cast("int") + 1, F.lit(LENGTH))
    return (pieces.withColumn("shift", F.explode(F.sequence(F.lit(0).cast("long"), F.col("starts") - 1)))
            .select("piece_id", "copies", "shift", F.unhex(F.md5(string)).alias("string_id"), string.alias("string")))


def different_pieces(pieces: DataFrame, n_shards: int) -> DataFrame:
    """(shard, piece_id, piece, copies, starts): each different piece once, dealt out by its gram.

    Bytes move once: the rows of a shard arrive together and stay to be sorted. Rows without
    bytes are counted before they join them.
    """
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(n_shards)))
    given = dealt.where("piece IS NOT NULL").select("shard", "piece_id", "piece", "starts", F.lit(1).cast("long").alias("copies"))
    more = dealt.where("piece IS NULL").groupBy("shard", "piece_id").agg(F.first("starts").alias("starts"), F.count("*").alias("copies"))
    return (given.unionByName(more, allowMissingColumns=True).repartition("shard").groupBy("shard", "piece_id")
            .agg(F.first("piece", ignorenulls=True).alias("piece"), F.sum("copies").alias("copies"), F.first("starts").alias("starts")))


def sorted_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What goes into the suffix arrays, and where it stands, for stored rows of cut_pieces.

    The first table has piece_id, piece, copies and shard, one row for each different piece; the
    second piece_id, text_key and first. Pieces round a passage that very many documents share
    are too much for one array. They are cut into single strings, each of which is a piece of
    its own, dealt out by its whole content.
    """
    def shards(size: int) -> int:
        return max(1, -(-size // SHARD_BYTES))

    columns = ["piece_id", "piece", "copies", "shard"]
    places = pieces.select("piece_id", "text_key", "first", "gram").distinct()
    sizes = pieces.where("piece IS NOT NULL").groupBy("gram").agg(F.sum(F.octet_length("piece")).alias("bytes"))
    large = F.col("bytes") > GROUP_BYTES
    total, large_bytes = sizes.agg(*[F.coalesce(F.sum(F.when(kind, F.col("bytes"))), F.lit(0)) for kind in (~large, large)]).first()
    if not large_bytes:
        return different_pieces(pieces, shards(total)).select(columns), places.drop("gram")
    shared = sizes.where(large).select("gram")
    strings = single_strings(stored(different_pieces(pieces.join(shared, "gram", "left_semi").withColumn("gram", F.xxhash64("piece_id")),
                                                     shards(large_bytes)), "text-shared-pieces"))
    single = stored(strings.groupBy("string").agg(F.sum("copies").alias("copies"), F.first("string_id").alias("piece_id"))
                    .select("piece_id", F.col("string").alias("piece"), "copies"), "text-strings")
    total += single.count() * LENGTH
    different = (different_pieces(pieces.join(shared, "gram", "left_anti"), shards(total)).select(columns)
                 .unionByName(single.withColumn("shard", F.pmod(F.xxhash64("piece"), F.lit(shards(total))))))
    cut = (places.join(shared, "gram", "left_semi").join(strings.select("piece_id", "shift", "string_id"), "piece_id")
           .select(F.col("string_id").alias("piece_id"), "text_key", (F.col("first") + F.col("shift")).alias("first")))
    return different, places.join(shared, "gram", "left_anti").select(cut.columns).unionByName(cut)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(text_key, spans) for rows of (text_key, text): start and end bytes to remove, not yet merged."""
    different, places = sorted_pieces(stored(cut_pieces(texts, _repeated_grams(texts)), "text-pieces"))
    runs = different.groupBy("shard").applyInPandas(lambda rows: repeated_starts(rows), "piece_id binary, start long, end long")
    return (places.join(runs, "piece_id")
            .select("text_key", F.struct((F.col("first") + F.col("start")).alias("start"),
                                         (F.col("first") + F.col("end") + LENGTH - 1).alias("end")).alias("span"))
            .groupBy("text_key").agg(F.collect_list("span").alias("spans")))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_spans(docs: DataFrame) -> tuple[DataFrame, Column]:
    """docs with one more column, and that column: the spans of each text. docs may have any other columns."""
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")
    spans = stored(repeated_spans(texts), "repeated-spans").select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    return docs.join(spans, F.xxhash64(docs["text"]) == spans["_key"], "left").drop(spans["_key"]), spans["_spans"]


def removal_digests(docs: DataFrame) -> DataFrame:
    """What removing repeats does to each row of docs (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the remaining bytes). All
    occurrences go, also those within one document; strings are judged on the input. NULL
    texts count as empty. Repeated rows are repeats of each other. Other columns are ignored.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("_spans")):
                text, spans = text.as_py() or b"", merged(spans.as_py())
                rows.append((len(text), sum(b - a for a, b in spans), len(spans), hashlib.sha256(without(text, spans)).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                                              pa.array(columns[3], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs.select("doc_id", "text"))[0].mapInArrow(
        digest, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs with repeats cut out of text; characters that lose a byte go as a whole. All rows stay."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else without(t.encode(), merged(s)).decode(errors="ignore")
                          for t, s in zip(texts, spans)], dtype=object)

    joined, spans = _with_spans(docs)
    return joined.withColumn("text", F.when(spans.isNull(), docs["text"]).otherwise(cut(docs["text"], spans))).drop(spans)


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated text in all documents."""
    return removal_digests(spark.read.parquet(f"{folder}/documents.parquet"))
