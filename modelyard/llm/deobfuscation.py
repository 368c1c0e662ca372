"""Deobfuscate words disguised by leetspeak, inserted spaces or repeated letters.

Text is modelled as the output of a noisy channel. Each character can be kept, substituted with a letter,
or deleted. Viterbi decoding, vectorised across words, finds the path through the resulting lattice that
minimises the sum of the channel cost and a character language model cost.
Any space can be deleted, so a text is split only where the split cannot change the lowest-cost path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    chunked_udf,
    chunk_slices,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from modelyard.llm.columns import sanitise_text
from modelyard.llm.letters import (
    END_OF_TEXT,
    to_code_points,
    build_letter_mask,
    encode_word_ngrams,
)

# Candidate letter substitutions for each digit or special character.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Costs are negative log probabilities, in units of 1 / _COST_PER_NAT nats.
_COST_PER_NAT = 16
_SUBSTITUTION_COST = 2 * _COST_PER_NAT
_DIGIT_CHOICE_COST = 2 * _COST_PER_NAT
# Deletions are cheaper within a clear obfuscation pattern, such as a letter of "iiidiot" or a dot of "i.d.i.o.t".
_PATTERN_DELETION_COST = 1 * _COST_PER_NAT
_ISOLATED_DELETION_COST = 8 * _COST_PER_NAT
_DISALLOWED = -1
_AS_WRITTEN, _DROPPED, _ARCS = 0, 3, 4

# Model alphabet: 0 is the word separator, followed by a-z, one symbol for all digits, and four classes of other letters.
_SYMBOL_BITS, _ORDER = 5, 4
_NUM_SYMBOLS = 2**_SYMBOL_BITS
_DIGIT, _OTHER_LETTERS = 27, 28
_CONTEXT_BITS = _SYMBOL_BITS * (_ORDER - 1)
_CONTEXT_MASK = 2**_CONTEXT_BITS - 1

_MAX_FRAGMENT_LENGTH = 2
_LATTICE_BYTES = 1 << 18
# Vectorised steps only pay off while many lattices are active, so lattices longer than this are decoded individually.
_LONGEST_IN_STEP = 2048
_STEP_CACHE_SIZE = 1 << 14
_PUNCTUATION = "\"'(),.:;?![]"


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model: each symbol's cost given the previous three in its word. Its size is fixed at 2 MiB."""

    costs: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on n-gram counts from the untruncated ``text`` column, with Witten-Bell smoothing."""
        partial_counts = docs.select(sanitise_text().alias("text")).mapInArrow(
            _count_ngrams, "gram bigint, times bigint"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("times").alias("times")).toArrow()
        )
        counts = np.zeros(_NUM_SYMBOLS**_ORDER)
        counts[totals["gram"].to_numpy()] = totals["times"].to_numpy()
        # Ignore n-gram 0 (a separator after a separator): consecutive separators count as one word boundary.
        counts[0] = 0
        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for order in range(1, _ORDER + 1):
            order_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
            num_successors = np.maximum(
                np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
            )
            probs = (order_counts + num_successors * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + num_successors
            )
        costs = np.rint(-np.log(probs.ravel()) * _COST_PER_NAT).astype(np.int16)
        costs[0] = 0
        return cls(costs)

    def restored(self, text: Column | str = "text") -> Column:
        """Return the most likely original text, lowercased and single-spaced. Null becomes an empty string."""
        return chunked_udf(self.restore, "string")(sanitise_text(text))

    def restore(self, texts: pa.Array) -> pa.Array:
        counts, spans = self.restore_spans(texts)
        return pc.binary_join(to_list_array(counts, spans.dictionary_decode()), " ")

    def restore_spans(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Return the span count per text and the deobfuscated spans. Each distinct span is decoded once."""
        counts, pieces = _pieces(texts)
        counts, spans = _merge_adjacent_tokens(
            counts, pieces, self._may_join(pieces), END_OF_TEXT
        )
        distinct_spans = spans.dictionary
        decoded = [
            self._decode(distinct_spans[chunk])
            for chunk in chunk_slices(get_lengths(distinct_spans), _LATTICE_BYTES)
        ]
        return counts, pa.DictionaryArray.from_arrays(
            spans.indices, pa.concat_arrays(decoded or [distinct_spans])
        )

    def _may_join(self, pieces: pa.DictionaryArray) -> np.ndarray:
        """Return a mask of the spaces between adjacent pieces that the lowest-cost path might delete.

        This depends only on the three symbols on either side. If those are unambiguous, both options are scored.
        """
        if len(pieces) < 2:
            return np.zeros(0, bool)
        distinct_pieces = pieces.dictionary
        indices = pieces.indices.to_numpy()
        features = np.hstack(
            [
                _boundary_features(distinct_pieces[chunk])
                for chunk in chunk_slices(get_lengths(distinct_pieces), _LATTICE_BYTES)
            ]
        )
        heads, tails, sizes = features.take(indices, axis=1)
        merge_mask = self._may_drop_gap(tails[:-1], heads[1:])

        # The context extends across a short piece if its other space is also deleted. Short pieces are never adjacent.
        short_idx = np.flatnonzero(sizes[1:-1] < _ORDER - 1) + 1
        prev_tails = tails[short_idx - 1]
        next_heads = heads[short_idx + 1]
        shifts = sizes[short_idx] * _SYMBOL_BITS
        merged_tails = np.where(
            prev_tails == _DISALLOWED,
            _DISALLOWED,
            prev_tails << shifts & _CONTEXT_MASK | tails[short_idx],
        )
        merge_mask[short_idx - 1] |= self._may_drop_gap(
            prev_tails, heads[short_idx] | next_heads >> shifts
        )
        merge_mask[short_idx] |= self._may_drop_gap(merged_tails, next_heads)
        return merge_mask

    def _may_drop_gap(self, tails: np.ndarray, heads: np.ndarray) -> np.ndarray:
        merged_context = tails & _CONTEXT_MASK
        split_context = 0
        cost_reduction = self.costs.take(merged_context << _SYMBOL_BITS).astype(
            np.int32
        )
        for shift in reversed(range(0, _CONTEXT_BITS, _SYMBOL_BITS)):
            symbol = heads >> shift & _NUM_SYMBOLS - 1
            merged_context = merged_context << _SYMBOL_BITS | symbol
            split_context = split_context << _SYMBOL_BITS | symbol
            cost_reduction += self.costs.take(split_context) - self.costs.take(
                merged_context
            )
            merged_context = _next_context(merged_context)
            split_context = _next_context(split_context)
        return (
            (cost_reduction >= _ISOLATED_DELETION_COST)
            | (tails == _DISALLOWED)
            | (heads == _DISALLOWED)
        )

    def _decode(self, spans: pa.Array) -> pa.Array:
        codes, lengths = to_code_points(spans)
        symbol_table = _build_symbol_table(codes)
        symbols = symbol_table.take(codes)
        piece_ends = np.flatnonzero(codes == ord(END_OF_TEXT))
        piece_lengths = np.diff(piece_ends, prepend=-1)
        arc_codes, arc_costs = _build_lattice(codes, symbols, piece_lengths)
        spaces = np.delete(piece_ends, piece_ends.searchsorted(lengths.cumsum() - 1))
        arc_codes[_AS_WRITTEN, spaces], arc_costs[_DROPPED, spaces] = (
            ord(" "),
            _ISOLATED_DELETION_COST,
        )

        # All paths converge after an unambiguous separator or three unambiguous symbols.
        # Decoding resumes from that context at the next ambiguous position.
        is_unambiguous = (arc_costs[1:] == _DISALLOWED).all(axis=0)
        convergence_points = np.flatnonzero(
            is_unambiguous
            & ((symbols == 0) | np.roll(is_unambiguous, 1) & np.roll(is_unambiguous, 2))
        )
        branch_points = np.flatnonzero(~is_unambiguous)
        stops, first_idx = np.unique(
            convergence_points[convergence_points.searchsorted(branch_points)] + 1,
            return_index=True,
        )
        starts = branch_points[first_idx]
        contexts = _next_context(
            encode_word_ngrams(symbols, _ORDER - 1, _NUM_SYMBOLS)[starts - 1]
        )
        arcs = self.best_arcs(
            symbol_table.take(arc_codes), arc_costs, starts, stops, contexts
        )

        # Only rewrite a piece with no letters if it merges with a neighbour, so "4 trees" is unchanged.
        merges_with_next = arcs[piece_ends] == _DROPPED
        arcs[
            np.repeat(
                ~(
                    _has_letter(symbols, piece_lengths)
                    | merges_with_next
                    | np.roll(merges_with_next, 1)
                ),
                piece_lengths,
            )
        ] = _AS_WRITTEN
        decoded = (
            arc_codes[arcs, np.arange(len(codes))][arcs != _DROPPED][:-1]
            .tobytes()
            .decode("utf-32-le")
        )
        return pc.split_pattern(pa.array([decoded]), END_OF_TEXT).flatten()

    def best_arcs(
        self,
        symbols: np.ndarray,
        arc_costs: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        contexts: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Run batched Viterbi decoding and return the lowest-cost path's arc at each position.

        ``symbols`` and ``arc_costs`` have one row per arc and one column per position. Each lattice starts from
        its entry in ``contexts`` and keeps the best path for every model context, so the result is exact.
        """
        arcs = np.full(symbols.shape[1], _AS_WRITTEN)
        lattice_ids = np.arange(len(starts))
        context = np.zeros_like(lattice_ids) + contexts
        cost = np.zeros_like(lattice_ids)
        is_long = stops - starts > _LONGEST_IN_STEP
        for start, stop, initial_context in zip(
            starts[is_long], stops[is_long], context[is_long].tolist()
        ):
            arcs[start:stop] = self._best_arcs_alone(
                symbols[:, start:stop], arc_costs[:, start:stop], initial_context
            )

        active, steps = lattice_ids[~is_long], []
        while len(active):
            active_positions = starts[lattice_ids[active]] + len(steps)
            arc, path = np.nonzero(
                arc_costs.take(active_positions, axis=1) != _DISALLOWED
            )
            position = active_positions[path]
            previous = active[path]
            lattice_ids = lattice_ids[previous]
            symbol = symbols[arc, position]
            emits_symbol = arc != _DROPPED
            ngram = context[previous] << _SYMBOL_BITS | symbol
            cost = (
                cost[previous]
                + arc_costs[arc, position]
                + self.costs[ngram] * emits_symbol
            )
            has_next = position + 1 < stops[lattice_ids]
            context = (
                np.where(emits_symbol, _next_context(ngram), context[previous])
                * has_next
            )

            state = lattice_ids << _CONTEXT_BITS | context
            sort_order = state.argsort(kind="stable")
            group_starts = np.flatnonzero(np.diff(state[sort_order], prepend=-1))
            best = np.minimum.reduceat(
                cost[sort_order] * len(cost) + sort_order, group_starts
            ) % len(cost)
            active = best[has_next[best]]
            steps.append(
                (
                    position.astype(np.int32),
                    arc.astype(np.int8),
                    previous.astype(np.int32),
                    best[~has_next[best]],
                )
            )

        paths = active
        for position, arc, previous, finished in reversed(steps):
            paths = np.concatenate([paths, finished])
            arcs[position[paths]] = arc[paths]
            paths = previous[paths]
        return arcs

    def _best_arcs_alone(
        self, symbols: np.ndarray, arc_costs: np.ndarray, context: int
    ) -> list[int]:
        """Viterbi-decode one lattice. Costs are relative to the best path, so repetitive input reuses cached steps."""
        # A context only affects the cost of the next three symbols, so paths outside this beam can safely be pruned.
        beam_threshold = (_ORDER - 1) * int(self.costs.max())

        @lru_cache(_STEP_CACHE_SIZE)
        def step(
            paths: tuple[tuple[int, int], ...], column: bytes
        ) -> tuple[tuple, tuple[int, ...]]:
            """Return the next (context, cost) pairs sorted by cost, and their packed (previous path, arc) backpointers."""
            fields, best = memoryview(column).cast("h"), {}
            for arc, (symbol, arc_cost) in enumerate(
                zip(fields[:_ARCS], fields[_ARCS:])
            ):
                for previous, (state, cost) in enumerate(
                    paths if arc_cost != _DISALLOWED else ()
                ):
                    if arc != _DROPPED:
                        ngram = state << _SYMBOL_BITS | symbol
                        state, cost = _next_context(ngram), cost + self.costs.item(
                            ngram
                        )
                    candidate = cost + arc_cost, previous * _ARCS + arc, state
                    best[state] = min(candidate, best.get(state, candidate))
            min_cost = min(best.values())[0]
            beam = sorted(
                candidate
                for candidate in best.values()
                if candidate[0] <= min_cost + beam_threshold
            )
            return tuple((state, cost - min_cost) for cost, _, state in beam), tuple(
                candidate[1] for candidate in beam
            )

        columns = np.vstack([symbols, arc_costs]).T.astype(np.int16).tobytes()
        stride = 4 * _ARCS
        paths, history = ((context, 0),), []
        for start in range(0, len(columns), stride):
            paths, backpointers = step(paths, columns[start : start + stride])
            history.append(backpointers)
        path, arcs = 0, []
        for backpointers in reversed(history):
            path, arc = divmod(backpointers[path], _ARCS)
            arcs.append(arc)
        return arcs[::-1]


def _next_context(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & _CONTEXT_MASK) * (ngrams & _NUM_SYMBOLS - 1 != 0)


def _build_symbol_table(codes: np.ndarray) -> np.ndarray:
    is_letter = build_letter_mask(codes)
    symbols = (
        is_letter
        * (_OTHER_LETTERS + np.arange(len(is_letter)) % (_NUM_SYMBOLS - _OTHER_LETTERS))
    ).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    symbols[ord("0") : ord("9") + 1] = _DIGIT
    return symbols


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_SYMBOLS**_ORDER, np.int64)
    for batch in batches:
        for chunk in chunk_slices(get_lengths(batch["text"]), CHUNK_BYTES // 2):
            codes, _ = to_code_points(batch["text"][chunk])
            counts += np.bincount(
                encode_word_ngrams(
                    _build_symbol_table(codes).take(codes), _ORDER, _NUM_SYMBOLS
                ),
                minlength=len(counts),
            )
    yield pa.record_batch({"gram": np.flatnonzero(counts), "times": counts[counts > 0]})


def _pieces(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts on whitespace, except between two short fragments, which may belong to one spaced-out word."""
    parts = pc.utf8_split_whitespace(texts)
    is_token = get_lengths(parts.flatten()) > 0
    tokens = parts.flatten().dictionary_encode().filter(is_token)
    counts = segment_sums(get_lengths(parts), is_token)

    trimmed_lengths = pc.utf8_length(
        pc.utf8_trim(tokens.dictionary, _PUNCTUATION)
    ).to_numpy()
    is_fragment = (trimmed_lengths <= _MAX_FRAGMENT_LENGTH)[tokens.indices.to_numpy()]
    return _merge_adjacent_tokens(
        counts, tokens, is_fragment[1:] & is_fragment[:-1], " "
    )


def _merge_adjacent_tokens(
    counts: np.ndarray,
    tokens: pa.DictionaryArray,
    merge_mask: np.ndarray,
    separator: str,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Merge each token with the next in its text where ``merge_mask`` is true. ``counts`` is the token count per text."""
    indices = tokens.indices.to_numpy()
    is_boundary = np.ones(len(tokens) + 1, bool)
    is_boundary[1:-1] = ~merge_mask
    is_boundary[lengths_to_offsets(counts)] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)

    is_run = sizes > 1
    fragments = tokens.dictionary.take(
        indices[concat_ranges(starts[is_run], sizes[is_run])]
    )
    runs = pc.binary_join(
        to_list_array(sizes[is_run], fragments), separator
    ).dictionary_encode()
    indices = indices[starts]
    indices[is_run] = runs.indices.to_numpy() + len(tokens.dictionary)
    spans = pa.DictionaryArray.from_arrays(
        indices, pa.concat_arrays([tokens.dictionary, runs.dictionary])
    )
    return segment_sums(counts, is_boundary[:-1]), spans


def _boundary_features(pieces: pa.Array) -> np.ndarray:
    """Return three rows: each piece's first three symbols, its trailing context, and how many context symbols it fills.

    An ambiguous head or tail is marked ``_DISALLOWED``. A piece that contains a separator fills the whole context.
    """
    codes, lengths = to_code_points(pieces)
    symbols = _build_symbol_table(codes).take(codes)
    is_unambiguous = (
        _build_lattice(codes, symbols, lengths)[1][1:] == _DISALLOWED
    ).all(axis=0)
    offsets = lengths_to_offsets(lengths)
    steps = np.arange(_ORDER - 1)[:, None]
    starts, stops = offsets[:-1], offsets[1:] - 1
    head_idx = np.minimum(starts + steps, stops)
    tail_idx = np.maximum(stops - 1 - steps, starts)
    heads = (symbols[head_idx] * _NUM_SYMBOLS ** steps[::-1]).sum(axis=0)
    tails = _next_context(
        encode_word_ngrams(symbols, _ORDER - 1, _NUM_SYMBOLS)[stops - 1]
    ).astype(np.int64)
    heads[~is_unambiguous[head_idx].all(axis=0)] = tails[
        ~is_unambiguous[tail_idx].all(axis=0)
    ] = _DISALLOWED
    sizes = np.where(
        symbols[tail_idx].all(axis=0),
        np.minimum(stops - starts, _ORDER - 1),
        _ORDER - 1,
    )
    return np.array([heads, tails, sizes], np.int32)


def _has_letter(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.logical_or.reduceat(
        (symbols != 0) & (symbols != _DIGIT), lengths_to_offsets(lengths)[:-1]
    )


def _build_lattice(
    codes: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code point and cost of each arc at each position.

    A piece with no letters allows no deletions, and allows substitutions only if it is a short fragment.
    """
    is_editable = np.repeat(_has_letter(symbols, lengths), lengths)
    is_editable[lengths.cumsum() - 1] = False
    can_substitute = is_editable | np.repeat(
        lengths <= _MAX_FRAGMENT_LENGTH + 1, lengths
    )

    substitutions = np.zeros((_DROPPED - 1, 128), "<u4")
    for char, letters in LEETSPEAK.items():
        substitutions[: len(letters), ord(char)] = [ord(letter) for letter in letters]
    arc_codes = np.vstack(
        [codes, substitutions.take(codes, axis=1, mode="clip"), codes]
    )
    costs = np.full((_ARCS, len(codes)), _DISALLOWED, np.int16)
    costs[_AS_WRITTEN] = (symbols == _DIGIT) * _DIGIT_CHOICE_COST
    costs[1:_DROPPED][
        (arc_codes[1:_DROPPED] != 0) & can_substitute
    ] = _SUBSTITUTION_COST

    is_repeat = (codes == np.roll(codes, 1)) & is_editable
    is_inner_separator = (
        (symbols == 0)
        & is_editable
        & np.roll(is_editable, 1)
        & np.roll(is_editable, -1)
    )
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_spaced = is_inner_separator & (
        (codes == np.roll(codes, 2)) | (codes == np.roll(codes, -2))
    )
    costs[_DROPPED, is_repeat | is_inner_separator] = _ISOLATED_DELETION_COST
    costs[_DROPPED, is_elongated | is_spaced] = _PATTERN_DELETION_COST
    return arc_codes, costs
