"""What a product has at a warehouse, taken lot by lot while requests pass in order."""

from __future__ import annotations

from bisect import bisect_left, insort


class Shelf:
    """Lots in the order in which they are picked: first to expire, then first made,
    then by code and id. A product without lots has one lot, ``None``.

    Quantities are whole thousandths.
    """

    def __init__(self) -> None:
        self.places: list[tuple] = []
        self.left: dict = {}
        self.total = 0
        self.first = 0  # every lot before this place is used up

    def add(self, place: tuple, quantity: int) -> None:
        """Put stock in; ``place`` is a lot's (expiry, made date, code, id)."""
        lot = place[-1]
        if lot not in self.left:
            self.left[lot] = 0
            insort(self.places, place)
        self.left[lot] += quantity
        self.total += quantity
        self.first = min(self.first, bisect_left(self.places, place))

    def covers(self, quantity: int, lot: int | None = None) -> bool:
        return quantity <= (self.total if lot is None else self.left.get(lot, 0))

    def take(self, quantity: int, lot: int | None = None) -> list[tuple]:
        """(lot, quantity) of each pick for a quantity that the shelf covers."""
        self.total -= quantity
        if lot is not None or None in self.left:
            self.left[lot] -= quantity
            return [(lot, quantity)]
        picks = []
        while quantity:
            now = self.places[self.first][-1]
            taken = min(quantity, self.left[now])
            if taken:
                picks.append((now, taken))
                self.left[now] -= taken
                quantity -= taken
            if quantity:
                self.first += 1
        return picks
