"""Task-local state for one shard of a hierarchical Pitman-Yor bigram model.

Terminology follows the Chinese restaurant process. Each context word has a restaurant, whose
customers are the tokens that follow it and whose dishes are their word types. Each table adds one
customer to the root restaurant shared by all contexts. The root backs off to a uniform distribution
over the vocabulary plus one out-of-vocabulary (OOV) word.

A shard holds a subset of the dishes with their seating in all contexts and at the root. It can
therefore resample both levels locally, and needs only the restaurant totals from other shards.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tallydiff.llm.arrays import combine, find_equal_runs, sum_by_run, uniform
from tallydiff.llm.seating import PitmanYorPrior, TableCountSampler

# Reserved hash for the root restaurant in the word array, where it always sorts first.
_ROOT = 0


class SeatingTotals(NamedTuple):
    """Customer and table counts for each word, both as a context and as a dish at the root."""

    customers: np.ndarray
    tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray


class ShardPredictions(NamedTuple):
    """A shard's terms of ``P(word | context) = backoff[context] * (boost[pair] + root[word])``.

    The per-word value arrays end with one entry for all OOV words. Pairs are grouped by word.
    """

    words: np.ndarray
    counts: np.ndarray
    root: np.ndarray
    backoff: np.ndarray
    pairs_per_word: np.ndarray
    contexts: np.ndarray
    boost: np.ndarray


class Seating(NamedTuple):
    """Gibbs sampler state. Fields ending in ``_seen`` are running sums over retained samples."""

    # Sorted hashes of all contexts and dishes.
    words: np.ndarray
    # Per dish. If a dish spans several shards, ``home`` is true only in the one that owns it.
    dishes: np.ndarray
    home: np.ndarray
    root_tables: np.ndarray
    root_tables_seen: np.ndarray
    # Per (context, dish) pair. ``context`` indexes ``words`` and ``dish`` indexes ``dishes``.
    context: np.ndarray
    dish: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    tables_seen: np.ndarray

    def own_totals(self) -> SeatingTotals:
        """Return this shard's contribution to the per-word totals."""
        size = len(self.words)
        totals = SeatingTotals(*np.zeros((4, size)))
        totals.customers[:] = np.bincount(self.context, self.customers, size)
        totals.tables[:] = np.bincount(self.context, self.tables, size)
        totals.root_customers[self.dishes] = self._sent_to_root(self.tables)
        totals.root_tables[self.dishes] = self.root_tables * self.home
        totals.customers[_ROOT] = totals.root_customers.sum()
        totals.tables[_ROOT] = totals.root_tables.sum()
        return totals

    def resampled(
        self,
        totals: SeatingTotals,
        priors: tuple[PitmanYorPrior, PitmanYorPrior],
        vocab_size: int,
        sweeps: range,
        accumulate: bool,
    ) -> "Seating":
        """Return the state after Gibbs sweeps that alternate between the contexts and the root.

        Counts from other shards are held fixed at their values in ``totals``. Random numbers are
        hashes of the dish and the sweep number, so task retries are deterministic.
        """
        context_sampler, root_sampler = map(TableCountSampler, priors)
        dish_hashes = self.words[self.dishes]
        pair_hashes = combine(dish_hashes[self.dish], self.words[self.context])
        other_tables = totals.tables[self.context] - self.tables
        root_customers = totals.root_customers[self.dishes]
        root_tables = totals.root_tables[self.dishes]
        remote_root_customers = root_customers - self._sent_to_root(self.tables)
        other_root_tables = totals.tables[_ROOT] - root_tables
        base_probs = np.full(len(self.dishes), 1 / (vocab_size + 1))

        state = self
        for sweep in sweeps:
            parent_probs = _root_probability(
                root_customers, root_tables, totals, root_sampler.prior, vocab_size
            )
            uniforms = uniform(combine(pair_hashes, sweep))
            tables = context_sampler.draw(
                self.customers, other_tables, parent_probs[self.dish], uniforms
            )
            root_customers = remote_root_customers + self._sent_to_root(tables)
            uniforms = uniform(combine(dish_hashes, sweep))
            root_tables = root_sampler.draw(
                root_customers, other_root_tables, base_probs, uniforms
            )
            state = state._replace(
                tables=tables,
                tables_seen=state.tables_seen + accumulate * tables,
                root_tables=root_tables,
                root_tables_seen=state.root_tables_seen + accumulate * root_tables,
            )
        return state

    def averaged(self, n_samples: int) -> "Seating":
        """Return the mean seating. A restaurant's predictions are linear in its table counts."""
        return self._replace(
            tables=self.tables_seen / n_samples,
            root_tables=self.root_tables_seen / n_samples,
        )

    def predictions(
        self,
        totals: SeatingTotals,
        priors: tuple[PitmanYorPrior, PitmanYorPrior],
        vocab_size: int,
    ) -> ShardPredictions:
        """Return this seating's predictive probabilities in the form used for scoring."""
        prior, root_prior = priors
        dish_totals = SeatingTotals(
            *(np.append(column[self.dishes], 0) for column in totals)
        )
        discounted_counts = self.customers - prior.discount * self.tables
        boost = discounted_counts / prior.escape_mass(totals.tables[self.context])
        dish_order = np.argsort(self.dish, kind="stable")
        return ShardPredictions(
            self.words[self.dishes],
            dish_totals.customers,
            _root_probability(
                dish_totals.root_customers,
                dish_totals.root_tables,
                totals,
                root_prior,
                vocab_size,
            ),
            prior.escape_mass(dish_totals.tables)
            / (prior.strength + dish_totals.customers),
            np.bincount(self.dish, minlength=len(self.dishes)),
            truncate_context_hash(self.words[self.context[dish_order]]),
            boost[dish_order].astype(np.float32),
        )

    def _sent_to_root(self, tables: np.ndarray) -> np.ndarray:
        return np.bincount(self.dish, tables, len(self.dishes))


class Scorer:
    """Looks up tokens in one shard's predictions."""

    def __init__(self, predictions: ShardPredictions):
        self._known = predictions
        self._words = pd.Index(predictions.words)
        pair_words = np.repeat(predictions.words, predictions.pairs_per_word)
        pair_idx, pair_keys = pd.factorize(pair_words + predictions.contexts)
        self._pairs = pd.Index(pair_keys)
        self._boost = np.append(np.bincount(pair_idx, predictions.boost), 0)

    def look_up(
        self, words: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's training count and its factor in the text's probability.

        Each word is the context of the next, and the end marker doubles as the start marker. Using
        a token's own backoff weight instead of its context's therefore gives the same product and
        needs only one word lookup.
        """
        # Missing keys get index -1, which selects the trailing entry for unseen words or pairs.
        predictions = self._known
        word_idx = self._words.get_indexer(words)
        boost = self._boost[self._pairs.get_indexer(words + contexts)]
        return predictions.counts[word_idx], predictions.backoff[word_idx] * (
            boost + predictions.root[word_idx]
        )


def truncate_context_hash(contexts: np.ndarray) -> np.ndarray:
    """Keep the high 32 bits of each hash. Contexts only need to be unique per dish and shard."""
    return (contexts >> 32).astype(np.uint32)


def aggregate_pair_counts(
    words: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct (word, context) pairs with their summed counts."""
    # This sort key clusters pairs by context, which improves compression.
    order = np.argsort(contexts + (words >> 14))
    words, contexts = words[order], contexts[order]
    starts, lengths = find_equal_runs(words, contexts)
    return [words[starts], contexts[starts], sum_by_run(counts[order], lengths)]


def initialize_seating(
    pairs: list[np.ndarray],
    owned_words: np.ndarray,
    replica_words: np.ndarray,
    discount: float,
) -> Seating:
    """Initialize the table counts of distinct pairs close to their prior expectation.

    ``owned_words`` and ``replica_words`` get a dish even if they occur in no pair. The latter are
    owned by another shard.
    """
    pair_words, contexts, customers = pairs
    dish_hashes, dish_idx = np.unique(
        np.concatenate([pair_words, owned_words, replica_words]), return_inverse=True
    )
    all_hashes = np.concatenate([contexts, dish_hashes, np.array([_ROOT], np.uint64)])
    words, word_idx = np.unique(all_hashes, return_inverse=True)
    word_idx = word_idx.astype(np.int32)
    return Seating(
        words=words,
        dishes=word_idx[len(contexts) : -1],
        home=~np.isin(dish_hashes, replica_words),
        root_tables=np.ones(len(dish_hashes), np.int64),
        root_tables_seen=np.zeros(len(dish_hashes), np.int64),
        context=word_idx[: len(contexts)],
        dish=dish_idx[: len(pair_words)].astype(np.int32),
        customers=customers,
        tables=(customers**discount).astype(np.int64),
        tables_seen=np.zeros(len(customers), np.int64),
    )


def _root_probability(
    customers: np.ndarray,
    tables: np.ndarray,
    totals: SeatingTotals,
    prior: PitmanYorPrior,
    vocab_size: int,
) -> np.ndarray:
    discounted_counts = customers - prior.discount * np.minimum(tables, customers)
    backoff_mass = prior.escape_mass(totals.tables[_ROOT]) / (vocab_size + 1)
    return (discounted_counts + backoff_mass) / (
        prior.strength + totals.customers[_ROOT]
    )
