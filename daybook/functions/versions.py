"""Numeric ordering of app versions. Lexicographic order puts 2.10.0 before the older 2.5.2."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# major.minor.patch, each with one to four digits and no leading zeros.
_NUMBER = "(?:0|[1-9][0-9]{0,3})"
_VERSION_PATTERN = rf"\A{_NUMBER}\.{_NUMBER}\.{_NUMBER}\z"
_BASE = 10_000


def version_rank(version: Column) -> Column:
    """Return a numeric sort key for a ``major.minor.patch`` version, or null if malformed."""
    major, minor, patch = (
        F.split_part(version, F.lit("."), F.lit(part)).try_cast("bigint")
        for part in (1, 2, 3)
    )
    return F.when(
        version.rlike(_VERSION_PATTERN), (major * _BASE + minor) * _BASE + patch
    )


@dataclass(frozen=True)
class VersionComparator:
    """Compares ``app_version`` lexicographically, or numerically if ``numeric`` is set.

    Malformed versions never match in numeric mode.
    """

    numeric: bool

    def at_least(self, version: str) -> Column:
        """Check whether ``app_version`` is greater than or equal to ``version``."""
        return self._key(F.col("app_version")) >= self._key(F.lit(version))

    def at_most(self, version: str) -> Column:
        """Check whether ``app_version`` is less than or equal to ``version``."""
        return self._key(F.col("app_version")) <= self._key(F.lit(version))

    def _key(self, version: Column) -> Column:
        return version_rank(version) if self.numeric else version
