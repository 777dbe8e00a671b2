"""Format-preserving encryption over arbitrary integer ranges (Black and Rogaway, 2002)."""

from dataclasses import dataclass, field
from hashlib import blake2b

_ROUNDS = 10
_MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class FeistelCipher:
    """A balanced Feistel network with a keyed BLAKE2b round function. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not _MIN_KEY_BYTES <= len(self.key) <= blake2b.MAX_KEY_SIZE:
            raise ValueError(
                f"a key has {_MIN_KEY_BYTES} to {blake2b.MAX_KEY_SIZE} bytes"
            )

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(domain_size)``. The tweak selects the permutation.

        The network operates on the next even power of two, so it is reapplied until the value is
        back in range (cycle walking). This takes fewer than four iterations on average.
        """
        if not 0 <= value < domain_size:
            raise ValueError("the value lies outside the range")
        half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
        while True:
            value = self._network(value, half_bits, f"{tweak}/{domain_size}")
            if value < domain_size:
                return value

    def permute_digits(
        self, digits: list[int], radices: list[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number so that each output digit depends on every input digit."""
        value, domain_size = 0, 1
        for digit, radix in zip(digits, radices):
            value = value * radix + digit
            domain_size = domain_size * radix
        value = self.permute(value, domain_size, tweak)
        permuted = []
        for radix in reversed(radices):
            value, digit = divmod(value, radix)
            permuted.append(digit)
        return permuted[::-1]

    def _network(self, value: int, half_bits: int, tweak: str) -> int:
        halves = list(divmod(value, 1 << half_bits))
        for round_idx in reversed(range(_ROUNDS)) if self.inverse else range(_ROUNDS):
            side = round_idx % 2
            digest = blake2b(
                f"{tweak}/{round_idx}/{halves[1 - side]}".encode(), key=self.key
            ).digest()
            halves[side] ^= int.from_bytes(digest, "big") % (1 << half_bits)
        return halves[0] << half_bits | halves[1]
