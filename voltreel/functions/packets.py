"""Column expressions for parsing hex-encoded sensor packets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    expr,
    get,
    lit,
    octet_length,
    shiftright,
    substring,
    unhex,
    when,
)

# Zero-based byte offsets: header 0-3, signed type 4, little-endian float 5-8, checksum 9.
HEADER_BYTES = range(0, 4)
BODY_BYTES = range(4, 10)
TYPE_BYTE = 4
VALUE_BYTES = range(5, 9)
CRC_BYTE = 9
CRC_POLYNOMIAL = 0x07


def is_packet(text: Column) -> Column:
    """Check that the string is valid hex and long enough to contain every packet field."""
    return (octet_length(text) >= 2 * BODY_BYTES.stop) & unhex(text).isNotNull()


def packet_type(packet: Column) -> Column:
    """Extract the sensor type as a signed byte (-128 to 127)."""
    return _extract_byte(packet, TYPE_BYTE).cast("int").bitwiseXOR(0x80) - 0x80


def packet_value_bits(packet: Column) -> Column:
    """Extract the reading's raw 32 bits, which keep signed zeros and NaN payloads distinct."""
    return sum(
        _extract_byte(packet, offset) * 256**i for i, offset in enumerate(VALUE_BYTES)
    )


def packet_crc(packet: Column) -> Column:
    """Extract the checksum sent by the device (0 to 255)."""
    return _extract_byte(packet, CRC_BYTE).cast("int")


def expected_crc(packet: Column) -> Column:
    """Compute the CRC-8 of the bytes before the checksum (init 0, MSB first, no final XOR)."""
    crc_table = expr(
        f"array({', '.join(str(_crc_remainder(byte)) for byte in range(256))})"
    )
    crc = lit(0)
    for offset in range(CRC_BYTE):
        crc = get(crc_table, crc.bitwiseXOR(_extract_byte(packet, offset).cast("int")))
    return crc


def float_from_bits(bits: Column) -> Column:
    """Reinterpret a bit pattern as an IEEE 754 single-precision float.

    Every step is exact in double precision, so subnormal values and -0.0 are preserved.
    """
    exponent = shiftright(bits, 23).bitwiseAND(0xFF)
    fraction = bits.bitwiseAND(0x7FFFFF)
    magnitude = (
        when(
            exponent == 0xFF, when(fraction == 0, float("inf")).otherwise(float("nan"))
        )
        .when(exponent == 0, fraction * 2.0**-149)
        .otherwise((fraction + 0x800000) * F.pow(2.0, exponent - 150))
    )
    return (magnitude * (1 - 2 * shiftright(bits, 31))).cast("float")


def _extract_byte(packet: Column, offset: int) -> Column:
    """Extract the unsigned byte at ``offset``.

    Parsing hex is slow, so the header and body are each parsed as one integer. Spark evaluates
    each of those subexpressions once per row, no matter how many bytes are extracted.
    """
    byte_range = HEADER_BYTES if offset in HEADER_BYTES else BODY_BYTES
    parsed = conv(
        substring(packet, 2 * byte_range.start + 1, 2 * len(byte_range)), 16, 10
    )
    return shiftright(
        parsed.try_cast("bigint"), 8 * (byte_range[-1] - offset)
    ).bitwiseAND(0xFF)


def _crc_remainder(byte: int) -> int:
    for _ in range(8):
        byte = ((byte << 1) ^ CRC_POLYNOMIAL if byte & 0x80 else byte << 1) & 0xFF
    return byte
