"""IPv4 address ranges in CIDR notation, such as `10.1.0.0/16`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_PREFIX_LENGTH = "/(?:3[0-2]|[12]?[0-9])"
_CIDR = rf"\A{_ADDRESS}{_PREFIX_LENGTH}\z"


def address_range(cidr: Column | str) -> Column:
    """Return a range's `first` and `last` addresses as integers, or null if it is malformed or has host bits set."""
    parts = F.split(F.regexp_substr(cidr, F.lit(_CIDR)), "[./]").cast("array<bigint>")
    first = ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
    size = F.pow(2, 32 - parts[4]).cast("bigint")
    return F.when(
        first % size == 0,
        F.struct(first.alias("first"), (first + size - 1).alias("last")),
    )


def parse_cidr_block(entry: Column | str) -> Column:
    """Encode an IP address or CIDR range as an integer: a leading 1 bit followed by the network prefix bits.

    Surrounding spaces and host bits are ignored. Return null if the entry is malformed.
    """
    trimmed = F.trim(entry)
    valid_entry = F.when(
        trimmed.rlike(rf"\A{_ADDRESS}(?:{_PREFIX_LENGTH})?\z"), trimmed
    )
    parts = F.split(
        F.concat(F.replace(valid_entry, F.lit("."), F.lit("/")), F.lit("/32")), "/"
    )
    # Pack the prefix length as a fifth octet: in a higher-order function, reusing `parts` would reparse the string.
    return F.aggregate(
        F.slice(parts, 1, 5),
        F.lit(1).cast("bigint"),
        lambda acc, part: acc * 256 + part.cast("bigint"),
        lambda acc: _shift_right(acc, 40 - acc % 256),
    )


def supernet_block(block: Column, prefix_length: int) -> Column:
    """Return the supernet with the given prefix length, or null if the block's own prefix is shorter."""
    subnet_bits = _prefix_length(block) - prefix_length
    return F.when(subnet_bits >= 0, _shift_right(block, subnet_bits))


def block_size(block: Column) -> Column:
    return _shift_right(F.lit(2**32), _prefix_length(block))


def format_cidr(block: Column) -> Column:
    """Format the block in CIDR notation using its network address."""
    octets = (
        F.shiftright(block * block_size(block), bits) % 256 for bits in (24, 16, 8, 0)
    )
    return F.concat(F.concat_ws(".", *octets), F.lit("/"), _prefix_length(block))


def _prefix_length(block: Column) -> Column:
    return F.length(F.bin(block)) - 1


def _shift_right(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number, bits.cast("int"))
