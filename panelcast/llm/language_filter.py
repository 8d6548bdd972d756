"""Language identification with a Bloom filter that holds one bit per language in every slot.

A language contains an n-gram of letters if enough of its documents do. Each such n-gram
sets its language's bit in a few slots of one table. Looking up an n-gram takes the bitwise
AND of its slots and so returns all languages that contain it at once. A text's n-grams are
counted per language in this way, less the share that the filter reports wrongly, and the
language with the highest count wins.

The filter is built by Spark from a sample of up to ``SAMPLE`` documents per language; texts
are read whole. Documents without text or language aren't learned from. Texts without a
letter are of the language ``und`` with score 0, and so is every text where nothing could
be learned. If no n-gram of a text is known, the commonest language is taken, with score 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import in_pieces, mix
from panelcast.session import ship_package

#: Documents per language that the filter is built from, about.
SAMPLE = 5_000
#: Share of a language's documents from which on it contains an n-gram.
LEAST_SHARE = 0.05
#: Lengths of n-grams, in letters; a word's edge counts as a letter.
SIZES = (3, 4)
#: Slots of the filter, a power of two, and slots that an n-gram takes.
SLOTS = 1 << 20
#: Bits of an n-gram's number; the others are free for the number of a text.
NGRAM_BITS = 44
PROBES = 3
#: Languages that share a word of bits.
WORD = 63
NO_LANGUAGE = "und"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)


def ngram_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of every n-gram of the lower-cased texts, and the index of its text.

    All that isn't a letter counts as a word's edge; n-grams lie within a word and its edges.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(f"\n{t}" for t in [*lowered, ""]).encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    owner = np.repeat(np.arange(len(lowered) + 1, dtype=np.int32), [*(len(t) + 1 for t in lowered), 1])
    kept = letter.copy()
    kept[:-1] |= letter[1:]
    kept[1:] |= letter[:-1]
    codes, letter, owner = np.where(letter, codes, 0)[kept].astype(np.uint64), letter[kept], owner[kept]
    hashes, owners = [], []
    value, whole = codes, np.ones(len(codes), dtype=bool)
    for size in range(2, SIZES[-1] + 1):
        n = max(0, len(codes) - size + 1)
        value = value[:n] * _FACTOR + codes[size - 1:]
        if size > 2:
            whole = whole[:n] & letter[size - 2:size - 2 + n]
        if size in SIZES:
            hashes.append(mix(value[whole[:n]]) >> np.uint64(64 - NGRAM_BITS))
            owners.append(owner[1:n + 1][whole[:n]])
    return np.concatenate(hashes), np.concatenate(owners)


def slots_of(hashes: np.ndarray, probe: int) -> np.ndarray:
    """The slot that each hash takes at one of its probes."""
    step = (hashes >> np.uint64(NGRAM_BITS // 2)) | np.uint64(1)
    return ((hashes + step * np.uint64(probe)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _language_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the batch's documents each language has each n-gram."""
    for batch in batches:
        languages = batch.column("language").to_numpy().astype(np.int64)
        at = 0
        for texts in in_pieces(batch.column("text")):
            hashes, owners = ngram_hashes(texts.to_pylist())
            found = np.unique(hashes << np.uint64(64 - NGRAM_BITS) | owners.astype(np.uint64))
            spoken = languages[at + (found & np.uint64((1 << 64 - NGRAM_BITS) - 1)).astype(np.int64)]
            for language in np.unique(spoken):
                known, counts = np.unique(found[spoken == language] >> np.uint64(64 - NGRAM_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(known), language, dtype=np.int32)), pa.array(known.view(np.int64)),
                     pa.array(counts, pa.int64())], ["language", "ngram", "documents"])
            at += len(texts)


def _probes(ngram: Column) -> Column:
    """The slots that each n-gram takes."""
    @F.arrow_udf("array<int>")
    def run(ngrams: pa.Array) -> pa.Array:
        hashes = ngrams.to_numpy(zero_copy_only=False).view(np.uint64)
        slots = np.stack([slots_of(hashes, k) for k in range(PROBES)], axis=1).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(hashes) + 1, dtype=np.int32) * PROBES),
                                        pa.array(slots.ravel()))

    return run(ngram)


@dataclass
class LanguageFilter:
    """The languages, the commonest first, and the words of bits of all slots."""

    languages: list[str]
    words: list[np.ndarray]

    def __post_init__(self):
        full = [np.count_nonzero(self.words[k // WORD] >> np.uint64(k % WORD) & np.uint64(1)) / SLOTS
                for k in range(len(self.languages))]
        self.wrong = np.minimum(np.array(full) ** PROBES, 0.999)

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, its n-grams that each language contains, and all its n-grams."""
        hashes, owners = ngram_hashes(texts)
        total = np.bincount(owners, minlength=len(texts))
        found = np.zeros((len(texts), len(self.languages)))
        slots = [slots_of(hashes, k) for k in range(PROBES)]
        for w, table in enumerate(self.words):
            bits = np.bitwise_and.reduce([table[s] for s in slots])
            for k in range(w * WORD, min((w + 1) * WORD, len(self.languages))):
                found[:, k] = np.bincount(owners, bits >> np.uint64(k % WORD) & np.uint64(1), minlength=len(texts))
        return np.clip((found - total[:, None] * self.wrong) / (1 - self.wrong), 0, total[:, None]), total

    def predict(self, text: Column) -> Column:
        """Language and score of each text: the share of its n-grams that the language contains."""
        model = self

        @F.arrow_udf("lang_pred string, score double")
        def run(column: pa.Array) -> pa.Array:
            names, scores = [], []
            for texts in in_pieces(column):
                found, total = model.counts(texts.to_pylist())
                best = found.argmax(axis=1)
                names += [model.languages[k] for k in best]
                scores.append(found[np.arange(len(best)), best] / np.maximum(1, total))
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))],
                ["lang_pred", "score"])

        nothing = F.struct(F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
        if not self.languages:
            return nothing
        text = text.cast("string")
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), run(text)).otherwise(nothing)


def fit(documents: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang",
        sample: int = SAMPLE, least_share: float = LEAST_SHARE) -> LanguageFilter:
    """Build the filter from documents whose language is known.

    About ``sample`` documents of each language are chosen by a hash of their id, which is
    used for nothing else.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"),
                            F.col(f"`{language}`").cast("string").alias("name")).where("name is not null and text is not null")
    sizes = rows.groupBy("name").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "name").collect()
    languages = [r["name"] for r in sizes]
    if not languages:
        return LanguageFilter([], [])
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["name"], min(1.0, sample / r["n"]))])
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    chosen = rows.where(chance < share[F.col("name")]).select(number[F.col("name")].alias("language"), "text")
    least = F.array(*[F.lit(least_share * min(sample, r["n"])) for r in sizes])
    words = [np.zeros(SLOTS, dtype=np.uint64) for _ in range(-(-len(languages) // WORD))]
    contained = (chosen.mapInArrow(_language_ngrams, "language int, ngram long, documents long")
                 .groupBy("language", "ngram").agg(F.sum("documents").alias("documents"))
                 .where(F.col("documents") >= F.get(least, F.col("language"))))
    # One row per slot and word at most, whatever the number of documents.
    slots = (contained.select((F.col("language") / WORD).cast("int").alias("word"),
                              F.expr(f"shiftleft(1L, language % {WORD})").alias("bit"),
                              F.explode(_probes(F.col("ngram"))).alias("slot"))
             .groupBy("word", "slot").agg(F.bit_or("bit").alias("bits")).toArrow())
    word, slot, bits = (slots[c].to_numpy() for c in ("word", "slot", "bits"))
    for w, table in enumerate(words):
        table[slot[word == w]] = bits[word == w].astype(np.uint64)
    return LanguageFilter(languages, words)
