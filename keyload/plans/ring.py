"""The token ring, which maps token ranges to the store's nodes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keyload.errors import LoadRefused

# Ring size scales with the node count, not the data volume; this allows 4,096 nodes with 256 ranges each.
MAX_RING_RANGES = 1 << 20


@dataclass(frozen=True)
class Ring:
    """Ring tokens in ascending order and the nodes that own them.

    Each entry owns the range from the previous token (exclusive) to its own token (inclusive). The first entry
    also owns the wraparound range above the last token.
    """

    tokens: tuple[int, ...]
    nodes: tuple[str, ...]

    def __post_init__(self):
        if not 0 < len(self.tokens) <= MAX_RING_RANGES:
            raise LoadRefused(f"a ring has between 1 and {MAX_RING_RANGES} ranges")
        if len(self.nodes) != len(self.tokens) or list(self.tokens) != sorted(
            set(self.tokens)
        ):
            raise LoadRefused(
                "a ring has different tokens in ascending order, and one node for each"
            )

    @classmethod
    def current(cls, token_ring_df: DataFrame) -> Ring:
        """Build the current ring from rows of ``ring_token``, ``node_name`` and ``node_state``."""
        return cls._without(token_ring_df, "joining")

    @classmethod
    def planned(cls, token_ring_df: DataFrame) -> Ring:
        """Build the planned ring, which includes joining nodes and excludes leaving nodes."""
        return cls._without(token_ring_df, "leaving")

    @classmethod
    def _without(cls, token_ring_df: DataFrame, excluded_state: str) -> Ring:
        members_df = token_ring_df.filter(col("node_state") != excluded_state).select(
            "ring_token", "node_name"
        )
        rows = sorted(members_df.limit(MAX_RING_RANGES + 1).collect())
        return cls(
            tuple(row.ring_token for row in rows), tuple(row.node_name for row in rows)
        )

    def shares(self) -> list[float]:
        """Return the fraction of the token space covered by each range."""
        previous_tokens = (self.tokens[-1] - 2**64, *self.tokens[:-1])
        return [
            (token - previous) / 2**64
            for previous, token in zip(previous_tokens, self.tokens)
        ]

    def replicas(self, replication_factor: int) -> list[list[str]]:
        """Return each range's replicas: the first ``replication_factor`` distinct nodes clockwise, owner first."""
        if replication_factor < 1:
            raise LoadRefused("the replication factor must be at least 1")
        # Iterate in reverse so each list builds on its successor's. The first pass only handles the wraparound.
        replica_lists, replica_nodes = [], []
        for node in reversed(self.nodes * 2):
            replica_nodes = [
                node,
                *(other for other in replica_nodes if other != node),
            ][:replication_factor]
            replica_lists.append(replica_nodes)
        return replica_lists[::-1][: len(self.nodes)]
