"""Half-open byte ranges within texts. Each span is encoded as ``start * 2**32 + end``."""

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# Aggregate expression that concatenates the span lists of one text.
ALL_SPANS = "flatten(collect_list(spans))"


def merge_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per row; return sorted row indices, starts and ends."""
    rows = (
        offsets_to_row_indices(
            lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
        )
        << 32
    )
    flat = spans.flatten().to_numpy()
    starts = np.sort(rows | flat >> 32)
    ends = np.sort(rows | flat & 0xFFFFFFFF)
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def coverage_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes covered by ``spans``, for texts concatenated at ``offsets``."""
    rows, starts, ends = merge_spans(spans)
    boundaries = (np.stack([starts, ends], 1) + offsets[rows, None]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=offsets[-1])
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
