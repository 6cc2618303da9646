"""Score texts with a hierarchical Pitman-Yor trigram model of the corpus (Teh, 2006).

In the Chinese restaurant representation, each context has a restaurant: (u, v) backs off to (v),
which backs off to the root. No word or n-gram is pruned. N-grams are partitioned by v, so a shard
holds whole subtrees of restaurants and runs the Gibbs sampler on them independently. The subtrees
of frequent words are split across multiple shards to limit skew.

1. Count the words and assign their ids.
2. Each shard samples its seating and priors, then publishes its counts for the state it shares with
   other shards: the root's dishes, and any split restaurants and dishes.
3. Sample the root's tables. Using the global counts, each shard samples again and averages its
   n-grams' predictive probabilities over the sweeps.
4. Send the probabilities back to the token blocks that requested them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, median

from orderloom.llm.arrays import HASH_MULTIPLIER, group, lengths_to_offsets, mix64
from orderloom.llm.corpus import KEY, document_key, text_or_empty
from orderloom.llm.parcels import (
    PARCEL_SCHEMA,
    Columns,
    Router,
    map_parcels,
    sort_by_slot,
    cogroup_parcels,
    build_reply_columns,
)
from orderloom.llm.seating import (
    Level,
    Prior,
    unique_with_inverse,
    draw_rate_factors,
    draw_total_tables,
    mean_tables,
)
from orderloom.llm.token_blocks import TokenBlocks, block_row, tokenize
from orderloom.llm.words import spaced_words
from orderloom.llm.workspace import store, workspace

# The low bits of a word id store the bit length of its count, so any task can estimate frequency.
_COUNT_MAGNITUDE_BITS = 6
_SCORES_SCHEMA = (
    "doc_id long, doc long, variant long, trained boolean, n_tokens long, n_known long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class Settings:
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    shard_tokens: int = 1 << 19


@dataclass(frozen=True)
class _RootRestaurant:
    """The root restaurant: its totals, its dishes' common rate, and its base probability."""

    customers: int
    tables: float
    rate: float
    uniform: float
    prior: Prior

    def predict(self, customers: np.ndarray) -> np.ndarray:
        """Return each word's probability given its customer count, averaged over seatings."""
        discount = self.prior.discount
        strength = self.prior.strength
        discounted_counts = customers - discount * mean_tables(
            customers, self.rate, discount
        )
        backoff_mass = (strength + discount * self.tables) * self.uniform
        return (discounted_counts + backoff_mass) / (strength + self.customers)


def score_texts(
    docs: DataFrame, is_train: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the rows where ``is_train`` is true, and return every row's log10 probability.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-sequence (EOS) token
    appended; a null or empty text has only the EOS token. Duplicate rows are retained in both
    training and output. The result has one row per input row: doc_id, the document key, trained,
    n_tokens, n_known (tokens seen in training), train_tokens, ``base_score`` under add-one
    unigrams, ``score`` and ``perplexity``. All out-of-vocabulary words map to one unknown token,
    so every score is 0 if the training set is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(
        *document_key(),
        col("doc_id").isNull().alias("nameless"),
        coalesce(is_train, lit(False)).alias("trained"),
        text_or_empty().alias("text"),
    )
    with workspace(spark) as materialize:
        with workspace(spark) as materialize_blocks:
            tokenized = tokenize(texts, spaced_words)
            blocks = materialize_blocks(_assign_word_ids(tokenized, settings))
        n_train, n_types = (
            n or 0 for n in blocks.agg(F.sum("n_train"), F.sum("n_types")).first()
        )
        block_router = tokenized.route
        shard_router = Router.holding(
            tokenized.n_tokens + tokenized.n_texts, settings.shard_tokens
        )
        # Shard capacity in training tokens, so it is comparable with a word's training count.
        capacity = max(n_train // shard_router.size, 1)

        def request_probabilities(address: int, block: Columns) -> pa.RecordBatch:
            shard, trigrams, _ = _block_trigrams(block, shard_router, capacity)
            return shard_router.send(
                shard, **trigrams, **build_reply_columns(address, len(shard))
            )

        def score_block(_: int, block: Columns, replies: Columns) -> pa.RecordBatch:
            _, _, slot = _block_trigrams(block, shard_router, capacity)
            return _text_scores(
                block, sort_by_slot(replies)["log10"][slot], n_train, n_types
            )

        with workspace(spark) as materialize_replies:
            requests = map_parcels(blocks, request_probabilities)
            sizes = n_train, n_types, capacity
            replies = materialize_replies(
                _predict(requests, shard_router, block_router, sizes, settings)
            )
        scores = materialize(
            cogroup_parcels(
                blocks.groupBy("address"),
                block_router.deliver(replies),
                score_block,
                _SCORES_SCHEMA,
            )
        )
    return scores.withColumns(
        {
            "train_tokens": lit(n_train).cast("long"),
            "perplexity": F.pow(10, -col("score") / col("n_tokens")),
        }
    )


def _assign_word_ids(blocks: TokenBlocks, settings: Settings) -> DataFrame:
    """Add EOS tokens, global word ids (``numbers``) and training ``counts`` to each block."""
    shard_router = Router.holding(blocks.n_tokens, 4 * settings.shard_tokens)
    block_router = blocks.route

    def append_eos_tokens(block: Columns) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.insert(block["tokens"] + 1, np.cumsum(block["lengths"]), 0)
        return tokens, np.repeat(block["trained"], block["lengths"] + 1)

    def request_word_ids(address: int, block: Columns) -> pa.RecordBatch:
        words = np.append(np.uint64(0), block["vocabulary"])
        return shard_router.send(
            shard_router.address_of(words),
            word=words,
            count=np.bincount(*append_eos_tokens(block)).astype(np.int32),
            **build_reply_columns(address, len(words)),
        )

    def generate_word_ids(shard: int, requests: Columns) -> pa.RecordBatch:
        unique_rows, word_idx = group(requests["word"])
        counts = np.bincount(word_idx, requests["count"]).astype(np.int64)
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        word_ids = (
            rank * shard_router.size + shard
        ) << _COUNT_MAGNITUDE_BITS | np.frexp(counts)[1]
        is_type = np.zeros(len(word_idx), bool)
        is_type[unique_rows] = counts > 0
        replies = {
            "numbers": word_ids[word_idx],
            "counts": counts[word_idx],
            "is_type": is_type,
        }
        return block_router.send(requests["sender"], slot=requests["slot"], **replies)

    def apply_word_ids(
        address: int, block: Columns, replies: Columns
    ) -> pa.RecordBatch:
        words, (tokens, is_train) = sort_by_slot(replies), append_eos_tokens(block)
        n_types = words.pop("is_type").sum()
        doc_columns = {name: block[name] for name in (*KEY, "nameless", "trained")}
        encoded_block = (
            doc_columns | words | {"tokens": tokens, "lengths": block["lengths"] + 1}
        )
        return block_row(
            address, encoded_block, n_train=is_train.sum(), n_types=n_types
        )

    replies = shard_router.receive(
        map_parcels(blocks.parcels, request_word_ids), generate_word_ids, PARCEL_SCHEMA
    )
    schema = f"{PARCEL_SCHEMA}, n_train long, n_types long"
    return cogroup_parcels(
        blocks.parcels.groupBy("address"),
        block_router.deliver(replies),
        apply_word_ids,
        schema,
    )


def _get_count_magnitude(word_ids: np.ndarray) -> np.ndarray:
    return word_ids & (1 << _COUNT_MAGNITUDE_BITS) - 1


def _count_word_splits(word_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Return the number of splits per word, such that each fills at most a quarter of a shard."""
    return 1 << np.maximum(
        _get_count_magnitude(word_ids) + 3 - capacity.bit_length(), 0
    )


def _hash_word_ids(*id_columns: np.ndarray) -> np.ndarray:
    """Hash each row's sequence of word ids into a 64-bit key."""
    hashes = np.full(len(id_columns[0]), len(id_columns), np.uint64)
    for word_ids in id_columns:
        hashes *= HASH_MULTIPLIER
        hashes += word_ids.view(np.uint64)
        hashes = mix64(hashes)
    return hashes


def _block_trigrams(
    block: Columns, shard_router: Router, capacity: int
) -> tuple[np.ndarray, Columns, np.ndarray]:
    """Return the target shards, the block's distinct trigrams, and each token's trigram index."""
    w = block["numbers"][block["tokens"]]
    eos_id = block["numbers"][0]
    v = np.roll(w, 1)
    u = np.where(v == eos_id, eos_id, np.roll(v, 1))
    hashes = _hash_word_ids(u, v, w)
    unique_rows, trigram_idx = group(hashes)
    hashes, u, v, w = (column[unique_rows] for column in (hashes, u, v, w))
    n_splits = _count_word_splits(v, capacity)
    # Salt a frequent context by the next word, and a frequent bigram also by the preceding word.
    bigram_salt = (
        hashes.view(np.int64)
        & np.minimum(n_splits, _count_word_splits(w, capacity)) - 1
    )
    salt = (w >> _COUNT_MAGNITUDE_BITS) + bigram_salt & n_splits - 1
    shard = shard_router.address_of(
        mix64(v.view(np.uint64) * HASH_MULTIPLIER + salt.view(np.uint64))
    )
    # Sort equal contexts next to each other so that the parcels compress well.
    shard_dtype = np.min_scalar_type(shard_router.size)
    order = np.lexsort(
        ((v >> _COUNT_MAGNITUDE_BITS).astype(np.uint16), shard.astype(shard_dtype))
    )
    slot = np.empty(len(order), np.int32)
    slot[order] = np.arange(len(order))
    slot = slot[trigram_idx]
    count = np.bincount(slot, np.repeat(block["trained"], block["lengths"])).astype(
        np.int32
    )
    return (
        shard[order],
        {"u": u[order], "v": v[order], "w": w[order], "count": count},
        slot,
    )


class _Franchise:
    """One shard's Chinese restaurant franchise, built from the trigram requests it received."""

    def __init__(self, requests: Columns, capacity: int, priors: list[Prior]):
        unique_rows, self.dish_of = group(
            _hash_word_ids(requests["u"], requests["v"], requests["w"])
        )
        u, v, w = (requests.pop(name)[unique_rows] for name in "uvw")
        self.counts = np.bincount(self.dish_of, requests.pop("count"))
        (uv_rows, uv_idx), (vw_rows, vw_idx) = group(_hash_word_ids(u, v)), group(
            _hash_word_ids(v, w)
        )
        (v_rows, v_idx), (w_rows, w_idx) = group(_hash_word_ids(v[vw_rows])), group(
            _hash_word_ids(w[vw_rows])
        )
        self.words = w[vw_rows[w_rows]]
        self.triples = Level(uv_idx, vw_idx, self.counts, priors[1])
        self.triples.seat_minimally(self.counts)
        self.pairs = Level(v_idx, w_idx, np.bincount(vw_idx, self.counts), priors[0])
        self.pairs.seat_minimally(self.triples.parent_customers())
        self._parents, self._parent_of = unique_with_inverse(vw_idx[self.triples.free])

        def find_split_indices(rows: np.ndarray, *columns: np.ndarray) -> np.ndarray:
            return np.flatnonzero(
                np.all([_count_word_splits(c[rows], capacity) > 1 for c in columns], 0)
            )

        v_rows = vw_rows[v_rows]
        self.shared = (
            find_split_indices(v_rows, v),
            find_split_indices(vw_rows, v, w),
            find_split_indices(uv_rows, v),
        )
        v_rows, vw_rows, uv_rows = (
            rows[idx] for rows, idx in zip((v_rows, vw_rows, uv_rows), self.shared)
        )
        self.names = np.concatenate(
            (
                _hash_word_ids(self.words),
                ~_hash_word_ids(v[v_rows]),
                _hash_word_ids(v[vw_rows], w[vw_rows]),
                ~_hash_word_ids(u[uv_rows], v[uv_rows]),
            )
        )
        # Until other shards report, assume their splits of a restaurant have the same counts.
        estimated_counts = self.pairs.totals[:, self.shared[0]] * (
            _count_word_splits(v[v_rows], capacity) - 1
        )
        remote_counts = np.zeros((2, len(self.names)))
        remote_counts[:, len(self.words) : len(self.words) + len(v_rows)] = (
            estimated_counts
        )
        self.learn(remote_counts)

    def report(self) -> np.ndarray:
        """Return this shard's local customer and table counts for each key in ``names``."""
        root_customers = self.pairs.parent_customers()
        return np.hstack(
            (
                [root_customers, np.zeros_like(root_customers)],
                self.pairs.totals[:, self.shared[0]] - self.pairs.totals_outside[1],
                self.pairs.dishes[:, self.shared[1]],
                self.triples.totals[:, self.shared[2]] - self.triples.totals_outside[1],
            )
        )

    def learn(self, remote_counts: np.ndarray) -> None:
        """Store other shards' counts for each key in ``names``; word counts are global totals."""
        boundaries = np.cumsum([len(self.words), *map(len, self.shared[:2])])
        root_counts, v_counts, vw_counts, uv_counts = np.split(
            remote_counts, boundaries, axis=1
        )
        self.root_customers = root_counts[0]
        self.pairs.set_totals_outside(self.shared[0], v_counts)
        self.pairs.dishes_outside = self.shared[1], vw_counts
        self.triples.set_totals_outside(self.shared[2], uv_counts)

    def sweep(self, unigram_probs: np.ndarray, rng: np.random.Generator) -> None:
        bigrams, trigrams = self.pairs, self.triples
        bigram_probs = bigrams.predict(unigram_probs, self._parents, rng)
        trigrams.reseat(self.counts[trigrams.free], bigram_probs[self._parent_of], rng)
        customers = trigrams.parent_customers()[bigrams.free]
        bigrams.reseat(customers, unigram_probs[bigrams.parent[bigrams.free]], rng)


def _predict(
    requests: DataFrame,
    shard_router: Router,
    block_router: Router,
    sizes: tuple[int, int, int],
    settings: Settings,
) -> DataFrame:
    """Return reply parcels with the ``log10`` probability of each requested trigram."""
    n_train, n_types, capacity = sizes
    key_router = Router(shard_router.size // 4 + 1)

    def run_burn_in(shard: int, shard_requests: Columns) -> pa.RecordBatch:
        rng = np.random.default_rng([settings.seed, shard, 0])
        franchise = _Franchise(shard_requests, capacity, [Prior(), Prior()])
        approx_unigram_probs = 2.0 ** (_get_count_magnitude(franchise.words) - 0.5) / (
            n_train + 1
        )
        levels = franchise.pairs, franchise.triples
        for _ in range(settings.burn_in):
            franchise.sweep(approx_unigram_probs, rng)
            for level in levels:
                level.redraw_prior(rng)
        customers, tables = franchise.report().astype(np.int64)
        order = np.argsort(franchise.names)
        parcels = key_router.send(
            key_router.address_of(franchise.names[order]),
            name=franchise.names[order],
            is_word=order < len(franchise.words),
            customers=customers[order],
            tables=tables[order],
            **build_reply_columns(shard, len(order)),
        )
        priors = [value for level in levels for value in vars(level.prior).values()]
        return parcels.append_column("priors", pa.array([priors] * len(parcels)))

    def aggregate_counts(_: int, reported: Columns) -> pa.RecordBatch:
        unique_rows, key_idx = group(reported["name"])
        sums = {
            c: np.bincount(key_idx, reported[c]).astype(np.int64)
            for c in ("customers", "tables")
        }
        remote_counts = {
            c: total[key_idx] - reported[c] * ~reported["is_word"]
            for c, total in sums.items()
        }
        parcels = shard_router.send(
            reported["sender"], slot=reported["slot"], **remote_counts
        )
        root_dishes = sums["customers"][reported["is_word"][unique_rows]]
        root_dishes_column = pa.array(
            [root_dishes] + [None] * (len(parcels) - 1), pa.list_(pa.int64())
        )
        return parcels.append_column("root_dishes", root_dishes_column)

    with workspace(requests.sparkSession) as materialize:
        reports = store(
            shard_router.receive(
                requests, run_burn_in, f"{PARCEL_SCHEMA}, priors array<double>"
            )
        )
        median_priors = reports.agg(
            *(median(col("priors")[i]) for i in range(4))
        ).first()
        aggregated = materialize(
            key_router.receive(
                reports, aggregate_counts, f"{PARCEL_SCHEMA}, root_dishes array<long>"
            )
        )
    priors = [Prior(*median_priors[:2]), Prior(*median_priors[2:])]
    root = _sample_root_tables(
        aggregated.select(explode("root_dishes").alias("customers")), n_types, settings
    )

    def score_trigrams(
        shard: int, shard_requests: Columns, replies: Columns
    ) -> pa.RecordBatch:
        rng = np.random.default_rng([settings.seed, shard, 1])
        franchise = _Franchise(shard_requests, capacity, priors)
        replies = sort_by_slot(replies)
        remote_counts = np.empty((2, len(franchise.names)))
        remote_counts[:, np.argsort(franchise.names)] = (
            replies["customers"],
            replies["tables"],
        )
        franchise.learn(remote_counts)
        prob_sums = np.zeros(len(franchise.counts))
        unigram_probs = root.predict(franchise.root_customers)
        for sweep in range(-settings.burn_in, settings.samples):
            franchise.sweep(unigram_probs, rng)
            if sweep >= 0:
                prob_sums += franchise.triples.predict(
                    franchise.pairs.predict(unigram_probs)
                )
        log_probs = np.log10(np.minimum(prob_sums / settings.samples, 1)).astype(
            np.float32
        )
        return block_router.send(
            shard_requests["sender"],
            slot=shard_requests["slot"],
            log10=log_probs[franchise.dish_of],
        )

    replies = shard_router.deliver(aggregated.select("address", "parcel"))
    return cogroup_parcels(
        shard_router.deliver(requests), replies, score_trigrams, PARCEL_SCHEMA
    )


def _sample_root_tables(
    dishes: DataFrame, n_types: int, settings: Settings
) -> _RootRestaurant:
    """Sample the root restaurant's table count.

    Under a uniform base distribution, words with the same customer count are exchangeable, so a
    histogram of counts is sufficient. For n customers it has fewer than sqrt(2 n) bins.
    """
    histogram = dishes.filter("customers > 0").groupBy("customers").count().toArrow()
    customers, n_dishes = (
        column.to_numpy() for column in histogram.sort_by("customers")
    )
    rng = np.random.default_rng(settings.seed)
    prior = Prior()
    uniform_prob = 1 / (n_types + 1)
    tables = n_types
    for _ in range(20):
        rate = uniform_prob * draw_rate_factors(tables, prior, rng)
        tables = draw_total_tables(customers, n_dishes, rate, prior.discount, rng)
    expected_tables = float(n_dishes @ mean_tables(customers, rate, prior.discount))
    return _RootRestaurant(
        int(n_dishes @ customers), expected_tables, rate, uniform_prob, prior
    )


def _text_scores(
    block: Columns, log_probs: np.ndarray, n_train: int, n_types: int
) -> pa.RecordBatch:
    starts = lengths_to_offsets(block["lengths"])[:-1]
    tokens = block["tokens"]
    add_one_log_probs = np.log10((block["counts"] + 1) / (n_train + n_types + 1))
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc"], mask=block["nameless"]),
            **{name: block[name] for name in (*KEY, "trained")},
            "n_tokens": block["lengths"],
            "n_known": np.add.reduceat(
                (block["counts"] > 0)[tokens], starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(add_one_log_probs[tokens], starts),
            "score": np.add.reduceat(log_probs, starts, dtype=np.float64),
        }
    )
