"""Remove every passage that occurs more than once in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. Such strings are found without sorting every suffix of the corpus: each one
contains an anchor, the byte run with the smallest hash in it, and equal strings
have equal anchors in the same place. Only the surroundings of anchors that occur
again are sorted, forwards and backwards, by deep-shallow sorting; neighbours'
common prefixes then tell exactly which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import documents, drop_finished_shuffles, slices
from folio.llm.shingles import BASE, _powers, mix
from folio.llm.suffix_sort import common_prefix, deep_shallow_order

ANCHOR_BYTES = 40
FILTER_BITS = 1 << 25
# Anchors are looked for in pieces of this many bytes, so memory stays bounded.
PIECE_BYTES = 1 << 22
PLACE_BITS = 23


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes."""
    values = mix(np.arange(1, 257, dtype=np.uint64))[data]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(data)), out=total[1:])
    count = len(data) - length + 1
    return mix((total[length:] - total[:count]) * _powers(pow(BASE, -1, 1 << 64), count))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:count], from_left[width - 1 : width - 1 + count])


def _all_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors of all strings of ``length`` bytes."""
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    low = np.uint64((1 << PLACE_BITS) - 1)
    for offset in range(0, max(len(text) - length + 1, 0), PIECE_BYTES):
        found = run_hashes(np.frombuffer(text[offset : offset + PIECE_BYTES + length - 1], np.uint8), ANCHOR_BYTES)
        # Ties go to the last place, which the string alone decides.
        keyed = (found & ~low) | (low - np.arange(len(found), dtype=np.uint64))
        smallest = sliding_minimum(keyed, length - ANCHOR_BYTES + 1)
        place = np.unique(low - (smallest & low)).astype(np.int64)
        hashes.append(found[place])
        places.append(place + offset)
    return np.concatenate(hashes), np.concatenate(places)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors of all different strings of ``length`` bytes.

    Strings that repeat inside the text are represented by their first
    occurrence, so that long runs of one word have few anchors.
    """
    hashes, places = _all_anchors(text, length)
    if len(np.unique(hashes)) == len(hashes):
        return hashes, places
    windows = run_hashes(np.frombuffer(text, np.uint8), length)
    first = np.zeros(len(windows), bool)
    first[np.unique(windows, return_index=True)[1]] = True
    # An anchor stays if some first occurrence contains it and has no better one.
    reach = length - ANCHOR_BYTES
    seen = np.concatenate([[0], np.cumsum(first)])
    used = seen[np.minimum(places + 1, len(windows))] > seen[np.clip(places - reach, 0, len(windows))]
    return hashes[used], places[used]


def repeats_within(text: bytes, length: int) -> list[tuple[int, int]]:
    """Spans of strings of ``length`` bytes that occur again in the same text."""
    found, _ = _all_anchors(text, length)
    if len(np.unique(found)) == len(found):
        return []  # equal strings would have equal anchors
    hashes = run_hashes(np.frombuffer(text, np.uint8), length)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > 1)
    first, last = starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])]
    return [(int(a), int(b) + length) for a, b in zip(first, last)]


def repeated_spans(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int] | None]:
    """For surroundings of one anchor: how far repeated strings reach before and after its start.

    ``before`` has the reversed bytes in front of each occurrence, ``after`` those
    from its start on. A string with l bytes in front of the anchor repeats if
    another occurrence shares l bytes before it and ``length`` - l after it.
    """
    size, reach = len(after), length - ANCHOR_BYTES
    if size == 2:
        left = min(common_prefix(*before), reach)
        right = min(common_prefix(*after), length)
        return [(left, right)] * 2 if left + right >= length else [None] * 2

    def classes(texts: list[bytes], depths: np.ndarray) -> np.ndarray:
        order = deep_shallow_order(texts)
        shared = np.array([common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])])
        found = np.zeros((size, len(depths)), np.int64)
        found[order[1:]] = np.cumsum(shared[:, None] < depths[None, :], axis=0)
        return found

    fronts = np.arange(reach + 1)
    enough = (np.array([len(t) for t in before])[:, None] >= fronts) & (
        np.array([len(t) for t in after])[:, None] >= length - fronts
    )
    pair = classes(before, fronts) * size + classes(after, length - fronts)
    order = np.argsort(pair, axis=0, kind="stable")
    ranked = np.take_along_axis(pair, order, axis=0)
    same = ranked[1:] == ranked[:-1]
    none = np.zeros((1, len(fronts)), bool)
    twice = np.empty_like(enough)
    np.put_along_axis(twice, order, np.concatenate([same, none]) | np.concatenate([none, same]), axis=0)
    twice &= enough
    return [
        (int(row.nonzero()[0][-1]), length - int(row.nonzero()[0][0])) if row.any() else None for row in twice
    ]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as maximal separate ones, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _repeated_anchor_filter(texts: DataFrame, length: int) -> np.ndarray:
    """A bit map of fixed size in which the hash of every anchor that occurs again is set."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            found = [anchors((text or "").encode(), length)[0].view(np.int64) for text in frame["text"]]
            yield pd.DataFrame({"anchor": np.concatenate([*found, np.empty(0, np.int64)])})

    bit = F.pmod("anchor", F.lit(FILTER_BITS))
    cells = (
        texts.mapInPandas(find, "anchor bigint")
        .groupBy("anchor")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .groupBy(F.floor(bit / 32).alias("cell"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(bit, F.lit(32)).cast("int"))).alias("bits"))
    )
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    found = cells.toPandas()
    bits[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return bits


def _spans_of_texts(texts: DataFrame, length: int) -> DataFrame:
    """Repeated spans per text: ``key`` and ``spans``."""
    shared = texts.sparkSession.sparkContext.broadcast(_repeated_anchor_filter(texts, length))

    def surround(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for frame in slices(frames, 64):
            rows = []
            for key, text in zip(frame["key"], frame["text"]):
                data = (text or "").encode()
                hashes, places = anchors(data, length)
                cell = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
                known = (bits[cell // 32] >> (cell % 32).astype(np.uint32) & 1).astype(bool)
                for anchor, at in zip(hashes[known].view(np.int64).tolist(), places[known].tolist()):
                    start = max(at - length + ANCHOR_BYTES, 0)
                    rows.append((anchor, key, at, at - start, data[start : at + length]))
            yield pd.DataFrame(rows, columns=["anchor", "key", "place", "front", "around"])

    around = texts.mapInPandas(surround, "anchor bigint, key bigint, place bigint, front int, around binary")
    together = around.repartition("anchor").sortWithinPartitions("anchor", "front", "around")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def spans() -> Iterator[tuple[int, int, int]]:
            occurrences = [owners for _, _, owners in group]
            if len(group) > 1:
                found = repeated_spans([a[:f][::-1] for f, a, _ in group], [a[f:] for f, a, _ in group], length)
            else:
                found = [None]
            for (front, text, _), owners, span in zip(group, occurrences, found):
                if len(owners) > 1 and len(text) >= length:  # equal surroundings: all strings in them repeat
                    span = (front, len(text) - front)
                if span:
                    for key, place in owners:
                        yield key, place - span[0], place + span[1]

        names = ["key", "start", "end"]
        current, group, out = None, [], []
        for frame in slices(frames, 4096):
            for anchor, key, place, front, text in frame.itertuples(index=False):
                if anchor != current:
                    out += spans()
                    current, group = anchor, []
                if group and group[-1][0] == front and group[-1][1] == text:
                    group[-1][2].append((key, place))
                else:
                    group.append((front, text, [(key, place)]))
            yield pd.DataFrame(out, columns=names)
            out = []
        yield pd.DataFrame(list(spans()), columns=names)

    found = together.mapInPandas(compare, "key bigint, start bigint, end bigint")
    return found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes and strings never cross documents. Returns the
    id, the columns named in ``keep``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes, which may start or
    end inside a character).

    A null text counts as empty, and texts under ``length`` bytes stay whole. All
    occurrences go, the first too; repeated rows so lose long texts entirely.
    """
    drop_finished_shuffles(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [id_col, *(c for c in keep if c not in (id_col, text_col))]
    keyed = docs.select(F.struct(*names).alias("own"), F.xxhash64(text).alias("key"), text.alias("text"))
    found = _spans_of_texts(keyed.select("key", "text"), length).checkpoint()

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends):
            data = text.encode()
            known = [] if start is None else list(zip(start.tolist(), end.tolist()))
            spans = merge_spans(known + repeats_within(data, length))
            borders = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join([data[a:b] for a, b in zip(borders[::2], borders[1::2])])
            rows.append((len(data), len(data) - len(kept), len(spans), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(found, "key", "left")
    return joined.select("own", cut("text", F.col("spans.start"), F.col("spans.end")).alias("cut")).select("own.*", "cut.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    cut = remove_repeated_passages(documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
