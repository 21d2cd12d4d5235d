"""Screening configuration: all thresholds, weights and word lists, with their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from pathlib import Path

from tokensieve.clock import HOUR, MINUTE

# English stop words excluded from trends, in alphabetical order. Shorter ones already fail the minimum length check.
STOP_WORDS = tuple("""
    about above accordingly after again against all also although among and another any are because been before being
    below beside besides between beyond both but can comparatively concerning consequently conversely correspondingly
    could despite did does during each either except few finally for from further furthermore had has have hence here
    how however indeed inside instead into lest likewise may meanwhile might more moreover most must neither
    nevertheless nobody none nonetheless nor not nothing notwithstanding nowhere once onto other otherwise outside per
    shall should similarly since some subsequently such than that the there therefore these this those though through
    throughout thus towards underneath unless until upon via was were where whereas whether which while who whom whose
    why will with within without would yet
    """.split())


@dataclass(frozen=True)
class FeedRules:
    """Filter and batching settings for the new-pairs feed. Bounds are inclusive."""

    chain_ids: tuple[int, ...] = (1399811149,)
    require_mint_disabled: bool = True
    require_freeze_disabled: bool = True
    require_lp_burned: bool = False
    min_liquidity: float | None = None
    max_liquidity: float | None = None
    min_market_cap: float | None = None
    max_market_cap: float | None = None
    created_from: int | None = None
    created_until: int | None = None
    batch_seconds: int = 5


@dataclass(frozen=True)
class AdmissionRules:
    """Safety thresholds that an observation must meet to be ingested."""

    min_burn: float = 97
    min_launch_quote: float = 60
    launchpad_dex: int = 6
    launchpad_suffix: str = "pump"


@dataclass(frozen=True)
class ScoreRules:
    """Settings for combining five market ratios into one score. A ratio at or above its cap gets its full weight."""

    liquidity_cap: float = 2
    volume_cap: float = 0.1
    buy_sell_band: tuple[float, float] = (1.2, 3)
    fdv_cap: float = 10
    momentum_cap: float = 1
    liquidity_weight: float = 0.25
    volume_weight: float = 0.25
    buy_sell_weight: float = 0.15
    fdv_weight: float = 0.20
    momentum_weight: float = 0.15
    unknown_score: float = 0.1
    unknown_ratio: float = 0.1
    unknown_buy_sell_ratio: float = 1


@dataclass(frozen=True)
class HistoryRules:
    """Eligibility thresholds and decay rate for averaging a token's score history."""

    min_snapshots: int = 10
    fresh_seconds: int = MINUTE
    decay_per_hour: float = 0.1
    unknown_average: float = 0.1


@dataclass(frozen=True)
class RetentionRules:
    """Thresholds for purging a token. Ages are in seconds since pool creation."""

    min_fdv: float = 10_000
    low_cap_age: int = HOUR
    never_updated_age: int = 5 * MINUTE
    min_liquidity_ratio: float = 0.03
    max_age: int = 48 * HOUR


@dataclass(frozen=True)
class TierRules:
    """Tiering settings: step thresholds bucket metrics into classes, classes earn points, and points set the tier."""

    score_steps: tuple[float, ...] = (0.5, 0.7)
    growth_steps: tuple[float, ...] = (100,)
    cap_steps: tuple[float, ...] = (10_000, 20_000)
    score_points: float = 3
    growth_points: float = 0.5
    cap_points: float = 2
    # Inclusive point ranges. Any other value, including one between ranges, is tier 4.
    tier_1: tuple[float, float] = (12, float("inf"))
    tier_2: tuple[float, float] = (9, 11)
    tier_3: tuple[float, float] = (6, 8)


@dataclass(frozen=True)
class TrendRules:
    """Word filters and minimum frequency for detecting trending words in token names."""

    leading_words: int = 5
    min_word_bytes: int = 3
    min_frequency: int = 2
    stop_words: tuple[str, ...] = STOP_WORDS


@dataclass(frozen=True)
class HolderRules:
    """Upper limits that a token's holder report must meet to pass vetting. Shares are percentages of supply."""

    max_developer_share: float = 3.75
    max_insider_share: float = 20
    max_top_holder_share: float = 30
    max_snipers: int = 10


@dataclass(frozen=True)
class ScamRules:
    """Thresholds for detecting rug pulls, dumps, whale moves, insider exits and bundled trading."""

    rug_lookback: int = HOUR
    rug_factor: float = 10
    dump_factor: float = 2
    whale_points: float = 5
    insiders_present: float = 10
    insiders_gone: float = 1
    bundled_variation: float = 0.05


@dataclass(frozen=True)
class Rules:
    """All rules for a run, grouped by section."""

    feed: FeedRules = FeedRules()
    gate: AdmissionRules = AdmissionRules()
    score: ScoreRules = ScoreRules()
    history: HistoryRules = HistoryRules()
    retention: RetentionRules = RetentionRules()
    tiers: TierRules = TierRules()
    trends: TrendRules = TrendRules()
    holders: HolderRules = HolderRules()
    scams: ScamRules = ScamRules()

    def override(self, **sections: Mapping[str, object]) -> "Rules":
        """Return a copy with the given settings overridden, e.g. ``rules.override(gate={"min_burn": 90})``."""
        _validate_setting_names(self, sections)
        updated_sections = {}
        for name, settings in sections.items():
            section = getattr(self, name)
            _validate_setting_names(section, settings)
            values = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in settings.items()
            }
            updated_sections[name] = replace(section, **values)
        return replace(self, **updated_sections)

    @classmethod
    def from_toml(cls, path: str) -> "Rules":
        """Load rules from a TOML file with one table per section. Omitted settings keep their defaults."""
        return cls().override(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _validate_setting_names(config: object, overrides: Mapping[str, object]) -> None:
    unknown_names = overrides.keys() - {field.name for field in fields(config)}
    if unknown_names:
        raise ValueError(
            f"{type(config).__name__} has no setting named {', '.join(sorted(unknown_names))}"
        )


DEFAULT_RULES = Rules()
