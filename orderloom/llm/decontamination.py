"""Detect benchmark contamination in a corpus, whether items were copied or paraphrased.

1. Fit a latent semantic space to the passages of the whole corpus.
2. Use every item, and each short passage of it, as a query. Compute its cosine similarity with all
   overlapping corpus passages of a similar length.
3. Treat a similar passage as a candidate region if it also has enough IDF-weighted word overlap.
4. Verify the region using its word-level longest common subsequence (LCS) with the item, and by
   checking whether it contains the item's answer.

Short items make up too little of any passage to reach the similarity threshold, so those that have
an answer are also found by exact match, and the whole document is searched for their answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm import latent
from orderloom.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from orderloom.llm.corpus import KEY, attach, document_key, text_or_empty
from orderloom.llm.edit_distance import longest_common_subsequence
from orderloom.llm.words import split_batches_by_text_size, plain_words
from orderloom.llm.workspace import store, workspace
from orderloom.operators.joins import union_all

_CHUNK_WORDS = 8
_COSINES_PER_BATCH = 1 << 18
_LEAKS_SCHEMA = pa.schema(
    dict.fromkeys([*KEY, "item_id"], pa.int64())
    | {"overlap": pa.float64(), "has_answer": pa.bool_(), "cosine": pa.float64()}
)


@dataclass(frozen=True)
class Settings:
    dimensions: int = 128
    min_cosine: float = 0.5
    #: Minimum fraction of a query's IDF weight that a similar passage needs to become a candidate.
    min_weight: float = 0.3
    #: An item has leaked if at least this fraction of its words occurs in order.
    min_overlap: float = 0.6
    #: Overlap threshold used instead when the item's answer is also present.
    min_overlap_with_answer: float = 0.4
    #: An exact match of this many consecutive words is a leak regardless of the overlap.
    quote_words: int = 13
    #: Matches with fewer words are treated as coincidental, unless they cover both texts entirely,
    #: or are an exact match of a whole item in a document that also contains its explicit answer.
    min_words: int = 8
    #: Number of trailing words used as an item's answer when there is no ``answer`` column.
    answer_words: int = 4
    #: Approximate text size of each broadcast block of items. Each block takes one corpus scan.
    block_bytes: int = 2 << 20


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add ``leaks``: the ``(item_id, overlap, has_answer, cosine)`` of each item found in the text.

    ``benchmark`` has an integer ``item_id``, ``text``, and optionally an ``answer``. Case and
    punctuation are ignored. Texts and items without words never match. Duplicate items count
    once, and rows with the same id and text all get the same result.
    """
    return attach(
        docs,
        _find_leaks(docs, benchmark, settings),
        lambda row: {"leaks": coalesce(row["leaks"], array())},
    )


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the rows in which ``with_leaks`` finds no benchmark items."""
    keyed_df = docs.select(*document_key(), struct("*").alias("row"))
    return keyed_df.join(
        _find_leaks(docs, benchmark, settings), KEY, "left_anti"
    ).select("row.*")


def _find_leaks(docs: DataFrame, benchmark: DataFrame, settings: Settings) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    texts_df = docs.select(*document_key(), text_or_empty().alias("text"))
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.where(col("text") != "").select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    n_bytes = items_df.agg(
        F.sum(octet_length(concat_ws("", "text", "answer")))
    ).first()[0]
    n_blocks = (n_bytes or 0) // settings.block_bytes + 1

    with workspace(docs.sparkSession) as persist_result:
        space_bc = sc.broadcast(vars(latent.fit(texts_df, settings.dimensions)))

        def search_block(block: int) -> DataFrame:
            block_df = items_df.where(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
            )
            items_bc = sc.broadcast(block_df.distinct().toArrow())

            def scan_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                index = _BenchmarkIndex(
                    items_bc.value, latent.LatentSpace(**space_bc.value), settings
                )
                for batch in split_batches_by_text_size(batches, 1 << 18):
                    if leak_rows := list(index.leaks(batch)):
                        yield pa.record_batch(
                            list(zip(*leak_rows)), schema=_LEAKS_SCHEMA
                        )

            block_leaks_df = store(
                texts_df.mapInArrow(scan_partition, from_arrow_schema(_LEAKS_SCHEMA))
            )
            items_bc.destroy()
            return block_leaks_df

        leak = struct("item_id", "overlap", "has_answer", "cosine")
        leaks_df = union_all(search_block(block) for block in range(n_blocks))
        space_bc.destroy()
        return persist_result(
            leaks_df.groupBy(*KEY).agg(sort_array(collect_set(leak)).alias("leaks"))
        )


class _BenchmarkIndex:
    """Search index for matching one block of benchmark items against batches of documents."""

    def __init__(self, items: pa.Table, space: latent.LatentSpace, settings: Settings):
        self.space = space
        self.settings = settings
        self.ids = items["item_id"].to_pylist()
        texts = _hash_words_per_text(items["text"].combine_chunks())
        self.texts = [text.tolist() for text in texts]
        explicit_answers = _hash_words_per_text(items["answer"].combine_chunks())
        self.answers = [
            answer.tolist() or text[-settings.answer_words :]
            for answer, text in zip(explicit_answers, self.texts)
        ]
        self.short = {
            item: texts[item]
            for item, answer in enumerate(explicit_answers)
            if len(answer) and 0 < len(texts[item]) < settings.min_words
        }
        self.short_by_size = defaultdict(lambda: defaultdict(list))
        for item, text in self.short.items():
            self.short_by_size[len(text)][_hash_ngrams(text, len(text)).item()].append(
                item
            )

        queries_by_item = [
            _build_item_queries(latent.hashes_to_features(text)) for text in texts
        ]
        queries = [query for group in queries_by_item for query in group]
        lengths = np.array([len(query) for query in queries])
        self.item_of = lengths_to_row_indices(
            np.array([len(group) for group in queries_by_item], np.int64)
        )
        # Passages at level n span 2 ** (n + 1) chunks, with a stride of 2 ** n chunks.
        self.level = np.log2(lengths / (2 * _CHUNK_WORDS)).round().clip(0).astype(int)
        self.weight = np.array([space.idf[query].sum() for query in queries])
        vectors = np.array([space.word_vectors[query].sum(axis=0) for query in queries])
        self.vectors = latent.l2_normalize(
            vectors.reshape(len(queries), space.word_vectors.shape[1])
        )
        feature_keys = [
            i * latent.N_FEATURES + q.astype(np.int64) for i, q in enumerate(queries)
        ]
        self.uses = np.sort(
            np.concatenate([*feature_keys, [len(queries) * latent.N_FEATURES]])
        )

    def leaks(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the best verified match for each document and item as a ``_LEAKS_SCHEMA`` row."""
        words = plain_words(batch["text"])
        hashes = words.hashes()
        offsets = lengths_to_offsets(words.counts)
        regions = defaultdict(list)
        for candidates in self._candidates(
            latent.hashes_to_features(hashes), words.counts
        ):
            for row, item, *region in zip(*(column.tolist() for column in candidates)):
                regions[row, item].append(region)
        for row, item, cosine in self._short_quotes(hashes, offsets):
            regions[row, item].append([0, words.counts[row], cosine])
        for (row, item), spans in regions.items():
            text = hashes[offsets[row] : offsets[row + 1]]
            margin = len(self.texts[item])
            matches = []
            for start, end, cosine in sorted(spans, key=lambda span: -span[2]):
                if result := self._confirm(
                    item, text[max(start - margin, 0) : end + margin]
                ):
                    matches.append((*result, cosine))
                    if result == (1, True):
                        break
            if matches:
                yield *(batch[name][row].as_py() for name in KEY), self.ids[item], *max(
                    matches
                )

    def _short_quotes(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield ``(row, item, cosine)`` for the first exact match of each short item per text."""
        seen, vectors = set(), self.space.word_vectors
        for size, items_by_hash in self.short_by_size.items():
            ngram_hashes = _hash_ngrams(hashes, size)
            starts = np.flatnonzero(
                np.isin(ngram_hashes, np.fromiter(items_by_hash, np.uint64))
            )
            for start, row in zip(
                starts.tolist(), offsets.searchsorted(starts, "right") - 1
            ):
                end, ngram_hash = offsets[row + 1], ngram_hashes[start].item()
                if start + size > end or (row, ngram_hash) in seen:
                    continue
                seen.add((row, ngram_hash))
                passage = latent.hashes_to_features(
                    hashes[start:end][: max(size, 2 * _CHUNK_WORDS)]
                )
                embeddings = np.array(
                    [vectors[part].sum(axis=0) for part in (passage, passage[:size])]
                )
                cosine = np.dot(*latent.l2_normalize(embeddings)).round(3).item()
                yield from (
                    (int(row), item, cosine) for item in items_by_hash[ngram_hash]
                )

    def _candidates(
        self, features: np.ndarray, counts: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield candidate passages as arrays of row, item, start and end word offset, and cosine."""
        n_chunks = -(-counts // _CHUNK_WORDS)
        offsets = lengths_to_offsets(counts)
        rows = lengths_to_row_indices(n_chunks)
        starts = concat_ranges(0, n_chunks) * _CHUNK_WORDS
        chunks = latent.chunk_features(features, counts, _CHUNK_WORDS)
        vectors = latent.embed(chunks, self.space.word_vectors)
        for level in range(self.level.max(initial=-1) + 1):
            stride = _CHUNK_WORDS << level
            last_idx = np.flatnonzero(starts + stride >= counts[rows])
            passages = np.empty_like(vectors)
            np.add(vectors[:-1], vectors[1:], out=passages[:-1])
            passages[last_idx] = vectors[last_idx]
            queries = np.flatnonzero(self.level == level)
            for passage_idx, query_idx, cosines in self._close(passages, queries):
                hit_rows = rows[passage_idx]
                hit_starts = starts[passage_idx]
                sizes = np.minimum(2 * stride, counts[hit_rows] - hit_starts)
                hit_features = features[
                    concat_ranges(offsets[hit_rows] + hit_starts, sizes)
                ]
                keys = np.repeat(query_idx, sizes) * latent.N_FEATURES + hit_features
                shared_idf = self.space.idf[hit_features] * (
                    self.uses[self.uses.searchsorted(keys)] == keys
                )
                coverage = (
                    np.add.reduceat(shared_idf, lengths_to_offsets(sizes)[:-1])
                    / self.weight[query_idx]
                )
                candidates = (
                    hit_rows,
                    self.item_of[query_idx],
                    hit_starts,
                    hit_starts + sizes,
                    cosines,
                )
                yield [
                    column[coverage >= self.settings.min_weight]
                    for column in candidates
                ]
            is_even = starts % (2 * stride) == 0
            vectors = passages[is_even]
            rows = rows[is_even]
            starts = starts[is_even]

    def _close(
        self, passages: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        if not len(queries):
            return
        batch_size = _COSINES_PER_BATCH // len(queries) + 1
        query_vectors = self.vectors[queries].T
        for start in range(0, len(passages), batch_size):
            cosines = (
                latent.l2_normalize(passages[start : start + batch_size])
                @ query_vectors
            ).ravel()
            hits = np.flatnonzero(cosines >= self.settings.min_cosine)
            yield start + hits // len(queries), queries[hits % len(queries)], cosines[
                hits
            ].round(3)

    def _confirm(self, item: int, region: np.ndarray) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the item has leaked into the region, else ``None``."""
        item_words = self.texts[item]
        region_words = region.tolist()
        settings = self.settings
        lcs_length = longest_common_subsequence(item_words, region_words)
        too_short = lcs_length < min(
            settings.min_words, max(len(item_words), len(region_words))
        )
        if too_short and not (
            item in self.short
            and tuple(item_words) in _ngrams(region_words, len(item_words))
        ):
            return None
        overlap = lcs_length / len(item_words)
        answer = self.answers[item]
        has_answer = tuple(answer) in _ngrams(region_words, len(answer))
        if too_short and not has_answer:
            return None
        threshold = (
            settings.min_overlap_with_answer if has_answer else settings.min_overlap
        )
        ngram_sets = (
            _ngrams(words, settings.quote_words) for words in (item_words, region_words)
        )
        return (
            (overlap, has_answer)
            if overlap >= threshold or set.intersection(*ngram_sets)
            else None
        )


def _build_item_queries(item: np.ndarray) -> list[np.ndarray]:
    """Return a non-empty item and its overlapping passages, which detect partial matches."""
    last_start = len(item) - 2 * _CHUNK_WORDS
    starts = [*range(0, last_start, _CHUNK_WORDS), last_start] if last_start > 0 else []
    passages = [item[start : start + 2 * _CHUNK_WORDS] for start in starts]
    return [item, *passages] if len(item) else []


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words = plain_words(texts)
    return np.split(words.hashes(), lengths_to_offsets(words.counts)[1:])[:-1]


def _hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words."""
    ngram_hashes = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for shift in range(size):
        ngram_hashes = (
            ngram_hashes * HASH_MULTIPLIER + hashes[shift : shift + len(ngram_hashes)]
        )
    return ngram_hashes


def _ngrams(words: list[int], size: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(size))))
