"""Domain settings shared by every job.

The register identifies a donor only by name and postal code, names recipients
in free text and restates all fiscal years in each nightly file.  Everything
that is specific to that register lives here, so the same operators can run
over another register with other recipients or thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Column names of the register, as they appear in the cleaned rows.
SNAPSHOT = "snapshot_date"
NAME = "nom_prenom"
POSTAL = "code_postal"
YEAR = "annee_financiere"
PARTY = "entite_politique"
KIND = "type_dentite_politique"
AMOUNT = "montant_total"
RIDING_CODE = "co_circ"
RIDING_NAME = "nm_circ"

DONOR = (NAME, POSTAL)
RAW_COLUMNS = (NAME, POSTAL, YEAR, PARTY, KIND, AMOUNT)

MONEY = "decimal(18,2)"

# The five parties in scope, canonical name and short code, in report order.
PARTIES = (
    ("Coalition avenir Québec", "CAQ"),
    ("Parti conservateur du Québec", "PCQ"),
    ("Parti libéral du Québec", "PLQ"),
    ("Parti québécois", "PQ"),
    ("Québec solidaire", "QS"),
)

# Older spellings found in the register, rewritten to the canonical name by
# exact whole-string match (the last one has two spaces before the bracket).
ALIASES = {
    "Coalition avenir Québec - L'équipe Hélène Brassard-Nolet": "Coalition avenir Québec",
    "Parti conservateur du Québec - Équipe Gaston Parenteau": "Parti conservateur du Québec",
    "Parti libéral du Québec/Quebec Liberal Party": "Parti libéral du Québec",
    "Québec solidaire  (avant fusion)": "Québec solidaire",
}

# Recipient kind kept by the scope filter.
PARTY_KIND = "Parti"

# Raw register file names: a date then this suffix, nothing before or after.
RAW_SUFFIX = "contributions-pro-fr.csv"
RAW_NAME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}contributions-pro-fr\.csv\z"

# Result files of one snapshot date, in the order they are listed in reports.
RESULT_KINDS = ("cumulatif", "cumulatif_circ", "transfuges_od", "transfuges_summary")
DONE_KIND = "cumulatif"

# Length limit of a posted digest, in code points.
DIGEST_LIMIT = 276


@dataclass(frozen=True)
class Scope:
    """Which recipients count and how they are spelled."""

    parties: tuple = PARTIES
    aliases: dict = field(default_factory=lambda: dict(ALIASES))
    party_kind: str = PARTY_KIND

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.parties]

    @property
    def codes(self) -> list[str]:
        return [code for _, code in self.parties]

    @property
    def code_of(self) -> dict[str, str]:
        return dict(self.parties)


DEFAULT_SCOPE = Scope()

# Multi-party giving: a row counts when its amount reaches this threshold and a
# donor-year qualifies when it covers at least this many parties.
MIN_AMOUNT = 50
MIN_PARTIES = 2

# Report-day lags, in days, for "since yesterday" and "since last week".
LAG_DAY = 1
LAG_WEEK = 7

# Posts created before this year are candidates for deletion.
RETENTION_CUTOFF_YEAR = 2023
