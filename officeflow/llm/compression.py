"""How well a text compresses after sample text of a class: the basis of the compression classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Compressors:
    """One zstandard compressor for each class, with the class's sample as raw-content dictionary.

    Texts are compressed in blocks of ``block`` bytes, each right after the
    dictionary; in one piece, a long text would soon be its own best dictionary.
    """

    def __init__(self, samples: Sequence[bytes], block: int, level: int):
        import zstandard

        self.block = block
        self.each = [zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                level, source_size=block, dict_size=len(sample), write_content_size=False,
                write_checksum=False, write_dict_id=False)) for sample in samples]

    def sizes(self, text: bytes) -> list[int]:
        """The compressed size of the whole text for each class."""
        blocks = [text[i:i + self.block] for i in range(0, len(text), self.block)]
        return [sum(len(each.compress(b)) for b in blocks) for each in self.each]


def share(column: str, parts: int) -> Column:
    """A stable number from 0 to ``parts - 1`` for each id, to set rows aside for testing."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def sample(rows: DataFrame, label: str, key: str, value: Column, slots: int) -> DataFrame:
    """At most ``slots`` rows for each ``label``: ``label``, ``slot`` and ``value``.

    Keys fall into slots by hash and the smallest hash of a slot wins, so that the
    choice is even, repeatable, and needs one pass with little to shuffle.
    """
    mixed = F.xxhash64(key, F.lit("sample"))
    return (rows.where(F.col(label).isNotNull())
            .groupBy(F.col(label).alias("label"), F.pmod(F.xxhash64(key), F.lit(slots)).alias("slot"))
            .agg(F.min_by(value, mixed).alias("value")).where("value is not null"))


def middle(text: str, length: int) -> Column:
    """Up to ``length`` characters from the middle of a text."""
    start = F.greatest(F.lit(1), F.floor((F.length(text) - length) / 2) + 1).cast("int")
    return F.substring(F.col(text), start, F.lit(length))
