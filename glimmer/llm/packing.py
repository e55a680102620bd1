"""Packing tokenised documents into training sequences by minimum bin slack.

Only the number of pieces of each length matters for packing, so the packer
works on at most ``size`` counts, however many documents there are.  For each
sequence a subset-sum over the lengths still available, kept as bits of one
integer, finds the fullest combination.  A combination is used as often as
the counts allow before the next search.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glimmer.llm.graph import saved
from glimmer.sources.tables import read_table

#: White space by the Unicode property, which the tokenizers' own split rule goes by.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the visible run after it: no byte-level BPE token goes on from a visible character to white space.
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: The split rule of the byte-level BPE tokenizers that this module speeds up.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers.
_REMEMBERED = 400_000


def _fast_words(settings: dict) -> Callable[[str], list[int]] | None:
    """An encoder for single words, if the tokenizer's merges are in the order of their ids."""
    import tiktoken

    model, split = settings["model"], settings.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or settings.get("normalizer"):
        return None
    # Byte-level vocabularies write the printable Latin-1 bytes as themselves and the others from U+0100 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    if [model["vocab"].get(m.replace(" ", "")) for m in merged] != list(range(256, 256 + len(merged))):
        return None
    special = {t["content"] for t in settings.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@lru_cache(maxsize=1)
def token_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids (unsigned 32-bit) under a tokenizer's JSON settings.

    A Python worker keeps it, with the words it remembers, for its next tasks.
    """
    from tokenizers import Tokenizer

    whole, settings = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
    plain = lambda text: array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()
    fast = _fast_words(settings)
    if not fast:
        return plain
    special = [t["content"] for t in settings.get("added_tokens", [])]
    known: dict[str, bytes] = {}

    def ids(word: str) -> bytes:
        # letters that Unicode versions may disagree on take the tokenizer itself
        found = array("I", fast(word)).tobytes() if word.isascii() or max(word) < "ɐ" else plain(word)
        if len(known) >= _REMEMBERED:
            known.clear()
        if len(word) <= 40:
            known[word] = found
        return found

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return plain(text)
        return b"".join([get(word) or ids(word) for word in _WORD.findall(text)])

    get = known.get
    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut what is longer than ``size`` ids, the short piece first.

    Returns (doc_id, piece, start, length, ids_crc32).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(settings.value)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * b]))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths that fill ``room`` best, long ones preferred: {length: how many}."""
    limit = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, reach))
        left, batch = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... copies at a time reach every number of them
            batch = min(batch, left)
            reach |= reach << (batch * length) & limit
            left -= batch
            batch *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def minimum_slack(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Pack pieces, given as {length: count}, into sequences: combinations and how often each is used."""
    counts, plan = {k: n for k, n in counts.items() if n}, []
    while counts:
        first = max(counts)
        others = counts | {first: counts[first] - 1}
        chosen = fullest({k: n for k, n in others.items() if n}, size - first)
        chosen[first] = chosen.get(first, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        plan.append((chosen, times))
        for k, n in chosen.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return plan


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give each row of ``pieces`` (with a ``length`` from 1 to ``size``) a sequence_id and its offset there."""
    pieces = saved(pieces.withColumns({"_part": F.spark_partition_id(), "_order": F.monotonically_increasing_id()}))
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("held"))
    counts = {r.length: r.held for r in parts.groupBy("length").agg(F.sum("held").alias("held")).collect()}  # size rows at most
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for chosen, times in minimum_slack(counts, size):
        offset = 0
        for length, copies in chosen.items():
            rows.append((length, used[length], used[length] + copies * times, copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    # A few rows for each length: its pieces by number, and where they go.
    plan = pieces.sparkSession.createDataFrame(rows, "length long, low long, high long, copies long, first long, base long")
    before = F.sum("held").over(Window.partitionBy("length").orderBy("_part")) - F.col("held")
    numbered = (
        pieces.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_order")))
        .join(parts.select("length", "_part", before.alias("_before")), ["length", "_part"])
        .withColumn("_n", F.col("_before") + F.col("_row") - 1)
    )
    found = numbered.join(F.broadcast(plan), "length").where("_n >= low AND _n < high")
    return found.withColumns({
        "sequence_id": F.expr("first + (_n - low) div copies"),
        "offset": F.expr("base + (_n - low) % copies * length"),
    }).select(*[c for c in pieces.columns if c not in ("_part", "_order")], "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack the token ids of all documents into as few sequences of at most ``size`` ids as minimum bin slack finds.

    Returns a row per piece: (doc_id, piece, start, length, ids_crc32,
    sequence_id, offset).  A document is its token ids and ``end_id``; only
    documents longer than ``size`` are cut.  A null or empty text is the end
    id alone.  Rows are packed one by one, so repeated rows, repeated ids and
    null ids each keep their own place.  Other columns are ignored, and an
    empty table gives an empty result.

    ``tokenizer_file`` is a tokenizer's JSON file that the driver can read;
    by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, tokenizer_file, size, end_id, id_column, text_column), size)


def packed_sequences(spark: SparkSession, table_root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, table_root, "documents"))
