"""Viterbi decoding of scored sequences with a constant penalty for each label transition."""

import numpy as np

from millrace.llm.ragged import Ragged

_LANE_LENGTH = 128


def decode_label_runs(scores: Ragged, penalty: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each run of equal labels on the best path, in order.

    Each row of ``scores`` is a sequence whose items have one 32-bit integer score per label. Ties favour
    the lower label, and keeping the current label over switching.
    """
    is_non_empty = scores.lengths > 0
    seq_starts = scores.offsets[:-1][is_non_empty]
    run_ends = scores.offsets[1:][is_non_empty] - 1
    # A zero penalty at the start of each sequence lets all sequences be decoded as one.
    penalties = np.full(len(scores.values), penalty, np.int32)
    penalties[seq_starts] = 0
    path_scores = _forward_pass(scores.values, penalties)

    is_run_start = np.roll(path_scores, 1, axis=0) < -penalty
    is_run_start[seq_starts] = True
    backpointers = np.maximum.accumulate(
        is_run_start * np.arange(len(path_scores), dtype=np.int32)[:, None]
    )

    run_labels = np.full(len(path_scores), -1)
    while len(run_ends):
        labels = path_scores[run_ends].argmax(axis=1)
        run_starts = backpointers[run_ends, labels]
        run_labels[run_starts] = labels
        seq_starts, run_ends = (
            seq_starts[run_starts > seq_starts],
            run_starts[run_starts > seq_starts] - 1,
        )
    run_starts = np.flatnonzero(run_labels >= 0)
    return run_starts, run_labels[run_starts]


def _forward_pass(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return, per item and label, the score of the best path ending in that label relative to the overall best.

    Items are split into lanes that are processed in parallel. Each lane starts from a guessed state and is recomputed
    until that matches the previous lane's final state (Maleki, Musuvathi and Mytkowicz, 2014). Path scores converge
    quickly from any initial state, so two passes usually give the exact result regardless of sequence length.
    """
    num_items, num_labels = scores.shape
    padding = -num_items % _LANE_LENGTH
    emissions = (
        np.pad(scores, [(0, padding), (0, 0)])
        .reshape(-1, _LANE_LENGTH, num_labels)
        .transpose(1, 2, 0)
    )
    transition_scores = -np.pad(penalties, (0, padding)).reshape(-1, _LANE_LENGTH).T
    path_scores = np.empty(emissions.shape, np.int32)
    initial_states = np.zeros(emissions.shape[1:], np.int32)
    stale_lanes = np.arange(emissions.shape[2])
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step_scores, transition_score in zip(
            lane_scores, transition_scores.take(stale_lanes, axis=1), strict=True
        ):
            step_scores += np.maximum(state, transition_score)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = 1 + np.flatnonzero(
            (initial_states[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(2, 0, 1).reshape(-1, num_labels)[:num_items]
