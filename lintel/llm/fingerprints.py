"""Fingerprints of sequences that compose without the sequences (Karp and Rabin, 1987), as built-in expressions.

In each lane, the fingerprint of items ``t0, t1, ...`` is the polynomial ``t0 + t1 x + t2 x² + ...`` modulo a prime.
Pairs of a length and a fingerprint form a monoid: ``(m, a)`` followed by ``(n, b)`` is ``(m + n, a + x^m b)``. As
``x`` has an inverse, a head can also be taken off again. A fingerprint is an array with one number per lane.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, get, lit, pmod, shiftright, xxhash64


@dataclass(frozen=True)
class Fingerprints:
    """``modulus`` is a prime below 2^31, so that products fit a long."""

    lanes: int = 3
    modulus: int = 2**31 - 1

    def reduced(self, lanes: Sequence[Column | str]) -> Column:
        return array(*(pmod(lane, lit(self.modulus)).cast("long") for lane in lanes))

    def empty(self) -> Column:
        return self.reduced([lit(0)] * self.lanes)

    def _power(self, lane: int, exponent: Column) -> Column:
        """``x`` to any whole power, from one table per byte of the exponent."""
        base = random.Random(lane).randrange(2, self.modulus)
        exponent = pmod(exponent, lit(self.modulus - 1))
        power = lit(1)
        for shift in range(0, self.modulus.bit_length(), 8):
            table = ", ".join(
                f"{pow(base, digit << shift, self.modulus)}L" for digit in range(256)
            )
            digit = shiftright(exponent, shift).bitwiseAND(255).cast("int")
            power = power * get(expr(f"array({table})"), digit) % self.modulus
        return power

    def powers(self, exponent: Column) -> Column:
        return array(*(self._power(lane, exponent) for lane in range(self.lanes)))

    def terms(self, item: Column, n_before: Column) -> list[Column]:
        """Per lane, what an item adds to the fingerprint of the items before it. Running sums give all prefixes."""
        values = (
            pmod(xxhash64(lit(lane), item), lit(self.modulus))
            for lane in range(self.lanes)
        )
        return [
            value * self._power(lane, n_before) % self.modulus
            for lane, value in enumerate(values)
        ]

    def with_head_replaced(
        self, whole: Column, old_head: Column, new_head: Column, shift: Column
    ) -> Column:
        """``shift`` holds the ``powers`` of the new head's length less the old one's."""
        return self.reduced(
            [
                new_head[no] + shift[no] * (whole[no] - old_head[no])
                for no in range(self.lanes)
            ]
        )
