"""A character-level BiLSTM-CRF (Huang, Xu and Yu, 2015), small enough for corpus-scale inference.

Array axes are ordered as time, direction, feature and batch (the windows processed in parallel).
"""

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np

from clickmill.llm.pii_patterns import PII_KINDS, Span
from clickmill.llm.words import sizes_to_offsets, concat_ranges

EMBEDDING_DIM = 8
HIDDEN_DIM = 12

# BIO tagging: tag 0 is outside every span. Kind k uses 2k + 1 as its begin tag and 2k + 2 as its inside tag.
MAX_KINDS = np.iinfo(np.int8).max // 2
INVALID_TRANSITION_SCORE = -1e4

# Each window tags CORE characters, with MARGIN characters of context on either side.
CORE, MARGIN = 256, 24
WINDOWS_PER_BATCH = 768

# One symbol per code point. All ASCII digits share one symbol, as do all non-ASCII characters.
VOCABULARY_SIZE = 129
BYTE_TO_SYMBOL = bytes(
    min(code, 128) for code in bytes.maketrans(b"123456789", b"0" * 9)
)
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _isru(values: np.ndarray) -> np.ndarray:
    """Apply the ISRU activation ``x / sqrt(1 + x**2)``. It replaces tanh, which would dominate inference time."""
    denominator = np.square(values)
    denominator += 1
    return np.divide(values, np.sqrt(denominator, out=denominator), out=denominator)


def _isru_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_isru`` from its output values."""
    complement = np.maximum(1 - np.square(activations), 0)
    return complement * np.sqrt(complement)


def _logsumexp(scores: np.ndarray, axis: int) -> np.ndarray:
    max_scores = scores.max(axis)
    return max_scores + np.log(
        np.exp(scores - np.expand_dims(max_scores, axis)).sum(axis)
    )


class Tagger:
    """A BiLSTM-CRF tagger, initially untrained. Train it with ``fit`` and predict with ``spans``.

    ``kinds`` holds the standard PII kinds followed by ``further_kinds``. Case is irrelevant to the standard kinds,
    so the model is case-sensitive only if there are additional ones, such as names.
    """

    def __init__(self, further_kinds: Sequence[str] = (), seed: int = 0):
        self.kinds = tuple(dict.fromkeys([*PII_KINDS, *further_kinds]))
        if len(self.kinds) > MAX_KINDS:
            raise ValueError(f"a tagger tells at most {MAX_KINDS} kinds apart")
        self.tag_count = n_tags = 1 + 2 * len(self.kinds)
        self._alphabet = (
            BYTE_TO_SYMBOL.lower() if self.kinds == PII_KINDS else BYTE_TO_SYMBOL
        )
        self._draw = np.random.default_rng(seed)
        shapes = (
            (EMBEDDING_DIM, VOCABULARY_SIZE),
            (2, 4 * HIDDEN_DIM, HIDDEN_DIM + EMBEDDING_DIM + 1),
            (2, n_tags, HIDDEN_DIM),
            (n_tags, n_tags),
        )
        self.weights = [
            self._draw.normal(0, scale, shape).astype(np.float32)
            for scale, shape in zip((0.5, 0.15, 0.3, 0.0), shapes, strict=True)
        ]
        self.embedding, self.recurrent, self.output, self.moves = self.weights
        # Initially, bias the forget gate towards retaining state and penalize transitions that begin a span.
        self.recurrent[:, HIDDEN_DIM : 2 * HIDDEN_DIM, -1] = 1
        self.moves[:, 1::2] = -2

    def state(self) -> dict[str, Any]:
        """Serialize the kinds and weights as plain Python values."""
        return {
            "kinds": list(self.kinds),
            "weights": [weights.tolist() for weights in self.weights],
        }

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> "Tagger":
        tagger = cls(state["kinds"])
        for weights, stored in zip(tagger.weights, state["weights"], strict=True):
            weights[...] = stored
        return tagger

    def _symbols(self, text: str) -> bytes:
        return text.encode().translate(self._alphabet, CONTINUATION_BYTES)

    def _transitions(self) -> np.ndarray:
        """Return transition scores from each tag (row) to the next. An inside tag may only follow its own kind."""
        from_tag, to_tag = np.indices(self.moves.shape)
        allowed = (
            (to_tag % 2 == 1)
            | (to_tag == 0)
            | (from_tag == to_tag)
            | (from_tag == to_tag - 1)
        )
        return np.where(allowed, self.moves, np.float32(INVALID_TRANSITION_SCORE))[
            :, :, None
        ]

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield both directions' inputs, gates, cell state and hidden state per step. Gates are rescaled to [0, 1]."""
        cell = hidden = np.zeros((2, HIDDEN_DIM, symbols.shape[1]), np.float32)
        for pair in zip(symbols, symbols[::-1], strict=True):
            inputs = np.empty(
                (2, HIDDEN_DIM + EMBEDDING_DIM + 1, symbols.shape[1]), np.float32
            )
            inputs[:, :HIDDEN_DIM], inputs[:, -1] = hidden, 1
            for direction, symbol_ids in enumerate(pair):
                self.embedding.take(
                    symbol_ids,
                    axis=1,
                    out=inputs[direction, HIDDEN_DIM:-1],
                    mode="clip",
                )
            gates = _isru(self.recurrent @ inputs)
            sigmoids = gates[:, : 3 * HIDDEN_DIM]
            sigmoids += 1
            sigmoids *= 0.5
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, HIDDEN_DIM, -1
            ).swapaxes(0, 1)
            cell = forget_gate * cell
            cell += input_gate * candidate
            hidden = _isru(cell)
            hidden *= output_gate
            yield inputs, gates, cell, hidden

    def _emissions(
        self, steps: Iterator[tuple[np.ndarray, ...]], shape: tuple[int, int]
    ) -> np.ndarray:
        scores = np.zeros((shape[0], self.tag_count, shape[1]), np.float32)
        for t, (*_, hidden) in enumerate(steps):
            forward, backward = self.output @ hidden
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood of ``tags`` and its gradients for the emission and transition scores."""
        transitions = self._transitions()
        alpha = np.empty_like(scores)
        beta = np.zeros_like(scores)
        alpha[0] = transitions[0] + scores[0]
        for t in range(1, len(scores)):
            alpha[t] = _logsumexp(alpha[t - 1][:, None] + transitions, 0) + scores[t]
            beta[-1 - t] = _logsumexp(transitions + (scores[-t] + beta[-t]), 1)
        log_z = _logsumexp(alpha[-1], 0)
        marginals = np.exp(alpha + beta - log_z)
        expected_counts = np.exp(
            alpha[:-1, :, None] + transitions + (scores + beta - log_z)[1:, None]
        ).sum((0, 3))
        expected_counts[0] += marginals[0].sum(1)
        one_hot = tags[:, None] == np.arange(self.tag_count)[:, None]
        previous_tags = np.vstack([np.zeros_like(tags[:1]), tags[:-1]])
        transition_ids = (previous_tags * self.tag_count + tags).ravel()
        observed_counts = np.bincount(
            transition_ids, minlength=self.moves.size
        ).reshape(self.moves.shape)
        loss = (
            log_z.sum()
            - scores[one_hot].sum()
            - (observed_counts * transitions[:, :, 0]).sum()
        )
        return float(loss), marginals - one_hot, expected_counts - observed_counts

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute a batch's loss and its gradient for each of the ``weights``, using backpropagation through time."""
        steps = list(self._steps(symbols))
        loss, d_scores, d_transitions = self._crf_gradients(
            self._emissions(iter(steps), symbols.shape), tags
        )
        d_embedding, d_recurrent, d_output = (
            np.zeros_like(weights) for weights in self.weights[:3]
        )
        d_hidden = d_cell = np.zeros_like(steps[0][2])
        d_char_vectors = np.empty(
            (EMBEDDING_DIM, len(steps), 2, symbols.shape[1]), np.float32
        )
        for t, (inputs, gates, cell, hidden) in reversed(list(enumerate(steps))):
            d_step_scores = np.stack([d_scores[t], d_scores[-1 - t]])
            d_output += d_step_scores @ hidden.mT
            d_hidden = d_hidden + self.output.mT @ d_step_scores
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, HIDDEN_DIM, -1
            ).swapaxes(0, 1)
            activated_cell = _isru(cell)
            prev_cell = steps[t - 1][2] if t else 0
            d_cell = d_cell + d_hidden * output_gate * _isru_derivative(activated_cell)
            d_gates = np.concatenate(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_hidden * activated_cell,
                    d_cell * input_gate,
                ],
                1,
            )
            d_gates[:, : 3 * HIDDEN_DIM] *= (
                _isru_derivative(2 * gates[:, : 3 * HIDDEN_DIM] - 1) / 2
            )
            d_gates[:, 3 * HIDDEN_DIM :] *= _isru_derivative(candidate)
            d_recurrent += d_gates @ inputs.mT
            d_inputs = self.recurrent.mT @ d_gates
            d_hidden = d_inputs[:, :HIDDEN_DIM]
            d_cell = d_cell * forget_gate
            d_char_vectors[:, t] = d_inputs[:, HIDDEN_DIM:-1].swapaxes(0, 1)
        symbol_ids = np.stack([symbols, symbols[::-1]], 1).ravel()
        d_embedding += [
            np.bincount(symbol_ids, d_feature.ravel(), VOCABULARY_SIZE)
            for d_feature in d_char_vectors
        ]
        return loss, [d_embedding, d_recurrent, d_output, d_transitions]

    def fit(
        self,
        examples: Sequence[tuple[str, Sequence[Span]]],
        steps: int,
        batch: int = 32,
        lr: float = 0.04,
    ):
        """Train on short texts and their labelled spans with Adam. If spans overlap, only the first is used."""
        width = max(len(text) for text, _ in examples) + 1
        symbols = np.array(
            [list(self._symbols(text).ljust(width)) for text, _ in examples]
        ).T
        tags = np.zeros_like(symbols)
        for column, (_, spans) in zip(tags.T, examples, strict=True):
            for span in sorted(spans):
                if span.start < span.end and not column[span.start : span.end].any():
                    column[span.start : span.end], column[span.start] = (
                        2 * span.kind + 2,
                        2 * span.kind + 1,
                    )
        pad_lengths = np.array([width - len(text) for text, _ in examples])
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = self._draw.integers(len(examples), size=batch)
            # Shift some padding to the front, since ``spans`` prepends a blank margin to every text.
            positions = (
                np.arange(width)[:, None]
                - self._draw.integers(pad_lengths[batch_indices])
            ) % width
            _, gradients = self.gradients(
                symbols[positions, batch_indices], tags[positions, batch_indices]
            )
            norm = max(
                np.sqrt(sum((gradient**2).sum() for gradient in gradients)), batch
            )
            step_size = (
                lr
                * min(1, 2.5 * (1 - (step - 1) / steps))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient / norm - m)
                v += 0.01 * ((gradient / norm) ** 2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-6)

    def _window_scores(
        self, stream: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of emission scores for the windows at ``starts``, including their margins."""
        for batch_starts in np.array_split(
            starts, -(-len(starts) // WINDOWS_PER_BATCH)
        ):
            symbols = stream[
                np.arange(CORE + 2 * MARGIN)[:, None] + batch_starts
            ].astype(np.intp)
            yield self._emissions(self._steps(symbols), symbols.shape)

    def _finds_span(self, scores: np.ndarray) -> np.ndarray:
        """Return whether each window's best path scores higher than the all-outside path."""
        transitions = self._transitions()
        best_scores = transitions[0] + scores[0]
        outside_scores = best_scores[0].copy()
        for emissions in scores[1:]:
            best_scores = (best_scores[:, None] + transitions).max(0) + emissions
            outside_scores = outside_scores + transitions[0, 0] + emissions[0]
        return best_scores.max(0) > outside_scores

    def best_paths(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode sequences of the given ``lengths`` from their concatenated ``scores`` (character, tag)."""
        transitions = self._transitions()
        order = np.argsort(-lengths)
        starts = sizes_to_offsets(lengths)[order]
        lengths = lengths[order]
        n_active = np.searchsorted(-lengths, -np.arange(lengths[0]))
        best_scores = transitions[0] + scores[starts].T
        backpointers = np.zeros(scores.shape, np.int8)
        for t in range(1, lengths[0]):
            indices = starts[: n_active[t]] + t
            path_scores = best_scores[:, None, : len(indices)] + transitions
            backpointers[indices] = path_scores.argmax(0).T
            # Keep scores relative to the outside tag's score to avoid losing precision on long sequences.
            best_scores[:, : len(indices)] = (
                path_scores.max(0) + scores[indices].T - best_scores[0, : len(indices)]
            )
        tags = np.zeros(len(scores), np.int8)
        current_tags = best_scores.argmax(0)
        for t in reversed(range(lengths[0])):
            indices = starts[: n_active[t]] + t
            tags[indices] = current_tags[: len(indices)]
            current_tags[: len(indices)] = backpointers[indices, tags[indices]]
        return tags

    def spans(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each span predicted in the full texts.

        Overlapping windows are first decoded independently. Adjacent windows with detections may disagree about
        a shared span, so each character takes its scores from the window whose core contains it, and each run
        of such windows is decoded again as a single sequence.
        """
        sizes = np.array([len(text) for text in texts], np.int64)
        n_windows = -(-sizes // CORE)
        if not n_windows.any():
            return
        padded = (
            self._symbols(text).ljust(count * CORE + MARGIN)
            for text, count in zip(texts, n_windows, strict=True)
        )
        stream = np.frombuffer(b" " * MARGIN + b"".join(padded), np.uint8)
        rows = np.repeat(np.arange(len(texts)), n_windows)
        window_numbers = concat_ranges(np.zeros_like(n_windows), n_windows)
        starts = np.arange(len(rows)) * CORE + rows * MARGIN
        hits = np.flatnonzero(
            np.concatenate(
                [*map(self._finds_span, self._window_scores(stream, starts))]
            )
        )
        if not len(hits):
            return

        core_scores = [
            scores[MARGIN:-MARGIN].transpose(2, 0, 1)
            for scores in self._window_scores(stream, starts[hits])
        ]
        run_starts = np.flatnonzero(
            (np.diff(hits, prepend=-2) != 1) | (window_numbers[hits] == 0)
        )
        run_lengths = np.diff(run_starts, append=len(hits)) * CORE
        tags = self.best_paths(
            np.concatenate(core_scores).reshape(-1, self.tag_count), run_lengths
        )
        boundaries = np.append(np.flatnonzero((tags == 0) | (tags % 2 == 1)), len(tags))
        for offset in np.flatnonzero(tags % 2 == 1).tolist():
            window = hits[offset // CORE]
            length = int(boundaries[np.searchsorted(boundaries, offset) + 1]) - offset
            row = int(rows[window])
            start = int(window_numbers[window]) * CORE + offset % CORE
            if start < sizes[row]:
                yield row, Span(
                    start,
                    int(tags[offset]) // 2,
                    min(start + length, len(texts[row])),
                    learned=True,
                )
