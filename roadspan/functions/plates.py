"""Validate number plates and normalise them to the canonical format ``AB-123-CD``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value that a radar sends when it cannot read a plate.
UNREAD_PLATE = "NOREAD"

PLATE_LENGTH = 9

_NUM_MASKS = 3
_STRIPPED_PLATE_PATTERN = r"\A([A-Z]{2})([0-9]{3})([A-Z]{2})\z"


def is_unread(plate: Column) -> Column:
    """Check whether the radar failed to read the plate (null or ``UNREAD_PLATE``)."""
    return plate.isNull() | (plate == UNREAD_PLATE)


def is_well_formed(plate: Column) -> Column:
    """Check whether the whole string matches the canonical format, in uppercase ASCII letters and digits."""
    return plate.rlike(r"\A[A-Z]{2}-[0-9]{3}-[A-Z]{2}\z")


def _clean_plate(plate: Column) -> Column:
    return F.upper(F.regexp_replace(plate, "[^A-Za-z0-9]+", ""))


def is_normalisable(plate: Column) -> Column:
    """Check whether the plate's ASCII alphanumerics form two letters, three digits and two letters."""
    return ~is_unread(plate) & (
        is_well_formed(plate) | _clean_plate(plate).rlike(_STRIPPED_PLATE_PATTERN)
    )


def normalise_plate(plate: Column) -> Column:
    """Return a normalisable plate in canonical format. Non-nullable, so joins do not evaluate it twice."""
    formatted = F.regexp_replace(
        _clean_plate(plate), _STRIPPED_PLATE_PATTERN, "$1-$2-$3"
    )
    return F.coalesce(F.when(is_well_formed(plate), plate), formatted, F.lit(""))


def _split_characters(plate: Column) -> list[Column]:
    return [F.substring(plate, position, 1) for position in range(1, PLATE_LENGTH + 1)]


def one_character_masks(plate: Column) -> Column:
    """Build three blocking keys for fuzzy matching of a full-length plate.

    Each key is prefixed with its mask index and omits every third character, starting at that index.
    Plates that differ at one position, or only at positions omitted by the same mask, share exactly one
    key. Adjacent positions belong to different masks, so sequential plates do not create a hot key.
    """

    def build_key(mask_index: int) -> Column:
        unmasked_chars = [
            char
            for position, char in enumerate(_split_characters(plate))
            if position % _NUM_MASKS != mask_index
        ]
        return F.concat(F.lit(str(mask_index)), *unmasked_chars)

    return F.array(*map(build_key, range(_NUM_MASKS)))


def differ_in_one_character(plate: Column, other: Column) -> Column:
    """Check whether two full-length plates differ at exactly one position (Hamming distance 1)."""
    char_pairs = zip(_split_characters(plate), _split_characters(other), strict=True)
    return sum((left != right).cast("int") for left, right in char_pairs) == 1
