"""Check IP address and port expressions against Python's standard parsers."""

import ipaddress
import random

from pyspark.sql.functions import col

from gaugeworks.functions.network import (
    PRIVATE_NETWORKS,
    PUBLIC_EXCEPTIONS,
    in_private_network,
    ip_version,
    is_valid_port,
)
from gaugeworks.operators.batches import create_small_dataframe

EDGE_CASE_ADDRESSES = [
    "010.0.0.1",
    "10.0.0.256",
    "10.0.0",
    "10.0.0.0/8",
    "10.0.0.1:80",
    "167772161",
    "10.0.0.1\n",
    "1.2.3.4%eth0",
    "\N{ARABIC-INDIC DIGIT ONE}.0.0.1",
    "::",
    ":::",
    "1::2::3",
    "[::1]",
    "fe80::1%",
    "fe80::1%eth0",
    "fe80::1%a%b",
    "fe80::1%a/b",
    "fe80::1%1.2",
    "2600::1%a:10.0.0.1",
    "1:2:3:4:5:6:7::",
    "::2:3:4:5:6:7:8",
    "1:2:3:4::5:6:7:8",
    "1:2:3:4:5:6:1.2.3.4",
    "1:2:3:4:5::1.2.3.4",
    "1:2:3:4:5:6::1.2.3.4",
    "::10.0.0.1",
    "::0.0.0.1",
    "::FFFF:a00:1",
    "::ffff:010.0.0.1",
    "192.0.0.90",
    "192.0.0.100",
    "12345::",
    "",
]


def generate_boundary_addresses():
    for network in map(ipaddress.ip_network, PRIVATE_NETWORKS + PUBLIC_EXCEPTIONS):
        for address_int in (
            int(network[0]) - 1,
            int(network[0]),
            int(network[-1]),
            int(network[-1]) + 1,
        ):
            if 0 <= address_int < 2**network.max_prefixlen:
                address = type(network[0])(address_int)
                yield from (str(address), address.exploded.upper(), f"::ffff:{address}")


def generate_mutated_strings(texts, count):
    rng = random.Random(1)
    for text in rng.choices(texts, k=count):
        index = rng.randrange(len(text) + 1)
        yield text[:index] + rng.choice(
            ["", ":", "::", ".", "0", "9", "f", "g", "%"]
        ) + text[index + 1 :]


def classify_address(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None, False
    normalized = getattr(address, "ipv4_mapped", None) or address
    in_private_range, is_public_exception = (
        any(normalized in ipaddress.ip_network(network) for network in networks)
        for networks in (PRIVATE_NETWORKS, PUBLIC_EXCEPTIONS)
    )
    return address.version, in_private_range and not is_public_exception


def test_address_classification_matches_standard_library(spark):
    addresses = [*EDGE_CASE_ADDRESSES, *generate_boundary_addresses()]
    addresses += generate_mutated_strings(addresses, 4000)
    address_col = col("text")
    parsed_df = create_small_dataframe(spark, zip(addresses), "text string").select(
        address_col,
        ip_version(address_col),
        ip_version(address_col).isNotNull() & in_private_network(address_col),
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        (text, *classify_address(text)) for text in addresses
    ]


def test_valid_ports_are_decimals_in_range_after_truncation(spark):
    valid = [
        "0",
        "65535",
        "65535.9",
        "-0.5",
        "1e3",
        "+53",
        "80.",
        ".5",
        "-0.9999999999999999",
    ]
    invalid = [
        "-1",
        "65536",
        "http",
        "nan",
        "inf",
        "80d",
        "0x50",
        "8_0",
        "1e999",
        "4294967296",
        "80\n",
        ".",
        None,
    ]
    ports_df = create_small_dataframe(spark, zip(valid + invalid), "port string")
    actual = dict(ports_df.select("port", is_valid_port(col("port"))).collect())
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
