"""IP address and port tests as native expressions.

A valid IPv4 address has one spelling, and an IPv6 address has one once it is written out in full. A network
is a handful of prefixes of that spelling, so one anchored pattern tests any list of networks.
"""

import ipaddress
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    lit,
    lpad,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    split_part,
    substring_index,
    transform,
    upper,
    when,
)

from gaugeworks.functions.text import parse_decimal

# The special-purpose networks that are not globally reachable, and the reachable blocks inside them.
PRIVATE_NETWORKS = """
    0.0.0.0/8 10.0.0.0/8 127.0.0.0/8 169.254.0.0/16 172.16.0.0/12 192.0.0.0/24 192.0.2.0/24
    192.168.0.0/16 198.18.0.0/15 198.51.100.0/24 203.0.113.0/24 240.0.0.0/4
    ::/127 64:ff9b:1::/48 100::/64 2001::/23 2001:db8::/32 2002::/16 fc00::/7 fe80::/10
""".split()
PUBLIC_EXCEPTIONS = """
    192.0.0.9/32 192.0.0.10/32
    2001:1::1/128 2001:1::2/128 2001:3::/32 2001:4:112::/48 2001:20::/28 2001:30::/28
""".split()

_IPV4_MAPPED_PREFIX = "0" * 20 + "FFFF"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV4_SUFFIX_PATTERN = r"[0-9]+\.[0-9.]+\z"
_HEXTET = "[0-9A-Fa-f]{1,4}"


def _trailing_hextets_pattern(count: int) -> str:
    """A pattern for the final ``count`` groups of an IPv6 address; the last two may be a dotted quad."""
    if count < 2:
        return _HEXTET * count
    return f"(?:{_HEXTET}:){{{count - 2}}}(?:{_HEXTET}:{_HEXTET}|{_IPV4_PATTERN})"


def _ipv6_pattern() -> str:
    """Eight groups, or at most seven around one '::' (RFC 3986, section 3.2.2), then an optional zone."""
    forms = [
        f"(?:{_HEXTET}(?::{_HEXTET}){{0,{6 - after}}})?::{_trailing_hextets_pattern(after)}"
        for after in range(7)
    ]
    forms += ["::" + _trailing_hextets_pattern(7), _trailing_hextets_pattern(8)]
    return rf"\A(?:{'|'.join(forms)})(?:%[^%/]+)?\z"


def ip_version(address: Column) -> Column:
    """4 or 6 for a valid address, else null. Leading zeros in octets, prefix lengths and ports are invalid."""
    return when(address.rlike(rf"\A{_IPV4_PATTERN}\z"), 4).when(
        address.rlike(_ipv6_pattern()), 6
    )


def _hextets_to_hex(groups: Column) -> Column:
    return regexp_replace(
        regexp_replace(groups, r"\w+", "000$0"), r"\w*(\w{4})(?::|\z)", "$1"
    )


def ipv6_to_hex(address: Column) -> Column:
    """The 32 upper-case hexadecimal digits of an IPv6 address that is known to be valid."""
    text = upper(substring_index(address, "%", 1))
    groups = regexp_replace(text, _IPV4_SUFFIX_PATTERN, "")
    before_gap, after_gap = (
        _hextets_to_hex(split_part(groups, lit("::"), lit(part))) for part in (1, 2)
    )
    octets = regexp_extract_all(
        regexp_extract(text, _IPV4_SUFFIX_PATTERN, 0), lit("([0-9]+)")
    )
    tail = array_join(
        transform(octets, lambda octet: lpad(conv(octet, 10, 16), 2, "0")), ""
    )
    return overlay(lpad(concat(after_gap, tail), 32, "0"), before_gap, 1)


def _prefix_patterns(networks: Iterable[str]) -> tuple[str, str]:
    """Patterns for the start of an address in the networks: as a dotted quad, and as IPv6 digits."""
    dotted, mapped, digits = [], [], []
    for network in map(ipaddress.ip_network, networks):
        for block in network.subnets(prefixlen_diff=-network.prefixlen % 4):
            prefix = block.network_address.packed.hex().upper()[: block.prefixlen // 4]
            (mapped if network.version == 4 else digits).append(prefix)
        if network.version == 4:
            blocks = network.subnets(prefixlen_diff=-network.prefixlen % 8)
            octets = zip(
                *(
                    block.network_address.packed[: block.prefixlen // 8]
                    for block in blocks
                )
            )
            dotted.append(
                r"\.".join(
                    f"(?:{'|'.join(map(str, sorted(set(values))))})"
                    for values in octets
                )
            )
    return (
        rf"(?:{'|'.join(dotted)})\b",
        f"(?:{_IPV4_MAPPED_PREFIX}(?:{'|'.join(mapped)})|{'|'.join(digits)})",
    )


def in_private_network(address: Column) -> Column:
    """Whether an address that is known to be valid is private. A mapped address follows its IPv4 part."""
    patterns = zip(
        _prefix_patterns(PUBLIC_EXCEPTIONS), _prefix_patterns(PRIVATE_NETWORKS)
    )
    ipv4, ipv6 = (rf"\A(?!{public}){private}" for public, private in patterns)
    return when(address.contains(":"), ipv6_to_hex(address).rlike(ipv6)).otherwise(
        address.rlike(ipv4)
    )


def is_valid_port(port: Column) -> Column:
    """Whether the value is a decimal number that truncates to 16 unsigned bits: 0 to 65535. Never null."""
    truncated = parse_decimal(port.cast("string")).try_cast("int")
    return shiftright(truncated, 16).eqNullSafe(0)
