"""Delta encoding for families of highly similar sets: one pivot set plus a delta per member.

For pivots P, Q and signed deltas d, e, the intersection size of (P + d) and (Q + e) is the sum of
dot products P.Q + d.Q + P.e + d.e. Only the pivots need a full intersection, and all other
intersection sizes are derived from it.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tunetally.llm.arrays import list_array, lengths_to_offsets

MAX_MEMBERS = 256
FIELDS = ("set_ids", "copies", "pivot", "change_counts", "changes")
SCHEMA = "family long, " + ", ".join(f"{name} array<long>" for name in FIELDS)

# Maximum size of the largest matrix allocated for a family (members x changed shingles).
_MAX_CELLS = 1 << 22


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the `values` that are present in `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


@dataclass
class Family:
    """A group of similar shingle sets, delta-encoded against a pivot.

    The first member is the `pivot`, and its set ID is the family ID. `copies` holds the number of
    documents with each set. `changes` concatenates, in member order, the shingles that each member
    adds to or removes from the pivot.
    """

    set_ids: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    change_counts: np.ndarray
    changes: np.ndarray

    @classmethod
    def around(cls, set_id: int, copies: int, pivot: np.ndarray) -> "Family":
        """Create a family whose only member is the pivot."""
        return cls(
            np.array([set_id]), np.array([copies]), pivot, np.array([0]), pivot[:0]
        )

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> list["Family"]:
        """Deserialize structs with `FIELDS` into families, as zero-copy views of Arrow buffers."""
        columns = [rows.field(name) for name in FIELDS]
        split_columns = [
            np.split(c.values.to_numpy(), c.offsets.to_numpy())[1:-1] for c in columns
        ]
        return [cls(*fields) for fields in zip(*split_columns)]

    @staticmethod
    def to_arrow(families: list["Family"]) -> pa.RecordBatch:
        """Serialize a non-empty list of families to a record batch matching `SCHEMA`."""
        columns = {"family": np.array([family.set_ids[0] for family in families])}
        for name in FIELDS:
            arrays = [getattr(family, name) for family in families]
            columns[name] = list_array(
                np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
            )
        return pa.record_batch(columns)

    def adopt(self, set_id: int, copies: int, shingles: np.ndarray) -> bool:
        """Try to add a set to the family, and return whether it was added.

        The family must stay within its size limits, and the delta must be smaller than the set.
        """
        n_members = len(self.set_ids) + 1
        if n_members > MAX_MEMBERS or 2 * isin_sorted(
            shingles, self.pivot
        ).sum() <= len(self.pivot):
            return False
        delta = np.setxor1d(self.pivot, shingles, assume_unique=True)
        if n_members * (len(self.changes) + len(delta)) > _MAX_CELLS:
            return False
        self.set_ids = np.append(self.set_ids, set_id)
        self.copies = np.append(self.copies, copies)
        self.change_counts = np.append(self.change_counts, len(delta))
        self.changes = np.append(self.changes, delta)
        return True

    def signed_changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the member index and sign of each change: 1 if added, -1 if removed."""
        member_idx = np.repeat(np.arange(len(self.set_ids)), self.change_counts)
        return member_idx, np.where(isin_sorted(self.changes, self.pivot), -1, 1)

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each member."""
        member_idx, signs = self.signed_changes()
        return len(self.pivot) + np.bincount(
            member_idx, signs, len(self.set_ids)
        ).astype(np.int64)

    def links(self, other: "Family", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of cross-family pairs with Jaccard similarity >= `threshold`."""
        common_changes = np.intersect1d(self.changes, other.changes)
        self_overlap_delta, self_signs = self._effects(other.pivot, common_changes)
        other_overlap_delta, other_signs = other._effects(self.pivot, common_changes)
        intersection = (
            isin_sorted(self.pivot, other.pivot).sum()
            + self_overlap_delta[:, None]
            + other_overlap_delta
        )
        intersection += (self_signs @ other_signs.T).astype(np.int64)
        union = self.sizes()[:, None] + other.sizes() - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    def _effects(
        self, pivot: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's change in overlap with `pivot` and signed delta over `shingles`."""
        member_idx, signs = self.signed_changes()
        overlap_delta = np.bincount(
            member_idx, signs * isin_sorted(self.changes, pivot), len(self.set_ids)
        )
        sign_matrix = np.zeros((len(self.set_ids), len(shingles)), np.float32)
        mask = isin_sorted(self.changes, shingles)
        sign_matrix[member_idx[mask], np.searchsorted(shingles, self.changes[mask])] = (
            signs[mask]
        )
        return overlap_delta.astype(np.int64), sign_matrix
