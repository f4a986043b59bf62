"""A nearest-neighbour join that tolerates missing coordinates."""

from ledgerlens.operators.neighbours.join import NEIGHBOURS, NeighbourIndex, as_point

__all__ = ["NEIGHBOURS", "NeighbourIndex", "as_point"]
