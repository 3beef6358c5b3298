"""Exact weighted Jaccard similarity among a bounded number of bags."""

from collections.abc import Iterator, Sequence

import numpy as np

from creditroll.llm.bagminhash import Bag
from creditroll.llm.text_arrays import lengths_to_offsets


def find_spanning_edges(
    bags: Sequence[Bag], labels: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of label edges connecting all bag pairs with similarity >= `threshold`.

    Bags with the same label are already in the same connected component. Each bag is compared with
    all later bags in one vectorised step, stopping early once the remaining bags form one component.
    The largest component is ordered last, so its members are never compared with each other.
    """
    _, label_indices, label_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    order = np.lexsort((labels, label_counts[label_indices]))
    components = labels[order]
    elements, weights = map(np.concatenate, zip(*(bags[index] for index in order)))
    unique_elements, element_ids = np.unique(elements, return_inverse=True)
    offsets = lengths_to_offsets([len(bags[index].elements) for index in order])
    total_weights = np.add.reduceat(weights, offsets[:-1])
    current_weights = np.zeros(len(unique_elements), weights.dtype)
    for i in range(len(components)):
        if (components[i:] == components[i]).all():
            return
        start, end = offsets[i : i + 2]
        current_weights[element_ids[start:end]] = weights[start:end]
        min_weights = np.minimum(current_weights[element_ids[end:]], weights[end:])
        current_weights[element_ids[start:end]] = 0
        overlaps = np.add.reduceat(min_weights, offsets[i + 1 : -1] - end)
        is_similar = (
            overlaps / (total_weights[i] + total_weights[i + 1 :] - overlaps)
            >= threshold
        )
        min_label, *other_labels = np.unique(
            components[i:][np.append(True, is_similar)]
        ).tolist()
        if other_labels:
            components[np.isin(components, other_labels)] = min_label
            yield from ((min_label, label) for label in other_labels)
