"""Normalise free-text state names to state codes and regions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.functions.literals import map_lookup
from firstuse.functions.text import plain_letters

OTHER_STATE = "OT"
MAX_SPELLINGS = 10_000


@dataclass(frozen=True)
class StateSpellings:
    """State spelling lookups, stored as plain dicts so they can be saved with the model."""

    codes: dict[str, str]
    names: dict[str, str]
    regions: dict[str, int]

    @classmethod
    def from_table(cls, spellings_df: DataFrame) -> "StateSpellings":
        """Collect the catalogue, which covers a fixed set of states and does not grow with data."""
        rows = sorted(spellings_df.take(MAX_SPELLINGS + 1))
        if len(rows) > MAX_SPELLINGS:
            raise ValueError(f"a state catalogue has at most {MAX_SPELLINGS} spellings")
        return cls(
            codes={row.spelling: row.state_code for row in rows if row.kind == "code"},
            names={row.spelling: row.state_code for row in rows if row.kind == "name"},
            regions={
                row.spelling: row.region_bucket
                for row in rows
                if row.kind in ("code", "birth")
            },
        )

    def code(self, state_name: Column, normalised: Column | None = None) -> Column:
        """Map a state code or name to its code, ignoring case and accents; default to ``OT``.

        Pass ``normalised`` to reuse an existing :func:`plain_letters` result for the name.
        """
        return F.coalesce(
            map_lookup(F.upper(state_name), self.codes, "string"),
            map_lookup(
                plain_letters(state_name) if normalised is None else normalised,
                self.names,
                "string",
            ),
            F.lit(OTHER_STATE),
        )

    def region(self, birth_state: Column) -> Column:
        """Map a case-insensitive birth state code to its region (1 to 5), or 0 if unknown."""
        return F.coalesce(map_lookup(F.upper(birth_state), self.regions), F.lit(0))
