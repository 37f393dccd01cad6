"""Column expressions for IP address strings with an optional CIDR ``/prefix``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    shiftleft,
    shiftright,
    split,
    split_part,
    substring_index,
    when,
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}(?:/(?:3[0-2]|[12]?[0-9]))?\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def strip_prefix_length(address: Column) -> Column:
    """Remove the CIDR prefix length from an address."""
    return substring_index(address, "/", 1)


def with_prefix_length(address: Column) -> Column:
    """Append ``/128`` (IPv6) or ``/32`` (IPv4) if the address has no prefix length."""
    suffix = (
        when(address.contains("/"), "")
        .when(address.contains(":"), "/128")
        .otherwise("/32")
    )
    return concat(address, suffix)


def is_ipv4(address: Column) -> Column:
    """Check for a dotted-decimal IPv4 address with no leading zeros and an optional prefix."""
    return address.rlike(_IPV4)


def ipv4_to_long(address: Column) -> Column:
    """Convert an address that passes `is_ipv4` to its unsigned 32-bit value."""
    octets = split(strip_prefix_length(address), r"\.")
    return sum(
        shiftleft(get(octets, i).try_cast("long"), shift)
        for i, shift in enumerate(_OCTET_SHIFTS)
    )


def long_to_ipv4(number: Column) -> Column:
    """Convert an unsigned 32-bit value to a dotted-decimal IPv4 address."""
    octets = (shiftright(number, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS)
    return concat_ws(".", *(octet.cast("string") for octet in octets))


def prefix_length(address: Column) -> Column:
    """Return the CIDR prefix length, or null if there is none."""
    return split_part(address, lit("/"), lit(2)).try_cast("int")
