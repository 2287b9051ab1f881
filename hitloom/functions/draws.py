"""Deterministic random values derived from a seed, a salt and a row key.

Spark's ``rand`` depends on how rows are partitioned, so a retried task could produce different data.
These values are hash-based: they are stable across partitionings and recomputation, and values
generated with different salts are independent.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


@dataclass(frozen=True, eq=False)
class KeyedRandom:
    """Deterministic random column generator for rows identified by ``key``."""

    seed: int
    key: Column

    def unit(self, salt: str) -> Column:
        """Return a uniform value in [0, 1)."""
        return (
            F.shiftrightunsigned(self._bits(salt), 64 - _MANTISSA_BITS)
            / 2.0**_MANTISSA_BITS
        )

    def between(self, salt: str, low: Column | float, high: Column | float) -> Column:
        """Return a uniform value between ``low`` and ``high``."""
        return self.unit(salt) * (high - low) + low

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a uniform integer in [0, ``bound``)."""
        return F.pmod(self._bits(salt), F.lit(bound))

    def skewed(self, salt: str, scale: int) -> Column:
        """Return a float in [0, 1) times an integer below ``scale``: right-skewed, and may be 0."""
        return self.unit(f"{salt}.fraction") * self.below(f"{salt}.factor", scale)

    def ipv4(self, salt: str) -> Column:
        """Return an IPv4 address in dotted-decimal notation."""
        return F.concat_ws(
            ".", *(self.below(f"{salt}.{octet}", 256) for octet in range(4))
        )

    def uuid4(self, salt: str) -> Column:
        """Return a lowercase version 4 UUID with 122 random bits."""
        variant_and_clock = F.hex(self.below(f"{salt}.clock", 0x4000) + 0x8000)
        return F.lower(
            F.concat_ws(
                "-",
                self._hex_digits(f"{salt}.low", 8),
                self._hex_digits(f"{salt}.middle", 4),
                F.concat(F.lit("4"), self._hex_digits(f"{salt}.high", 3)),
                variant_and_clock,
                self._hex_digits(f"{salt}.node", 12),
            )
        )

    def _hex_digits(self, salt: str, num_digits: int) -> Column:
        return F.lpad(F.hex(self.below(salt, 16**num_digits)), num_digits, "0")

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.key)
