"""Survey parameters.

Everything that is specific to one field trip (staff lists, project id, temperature thresholds,
region boxes, species lists, class priority, photo links) lives in one frozen dataclass, so that
the same jobs can run for another trip by passing another ``SurveyConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Box:
    """A named longitude/latitude box; all four edges are inclusive."""

    name: str
    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float


# Island boxes (min_lon, min_lat, max_lon, max_lat), in tagging order: a later box wins where
# boxes overlap, so Maui wins its overlap with Molokai.
ISLAND_BOXES = (
    Box("Oahu", -158.3617, 21.1968, -157.5117, 21.7931),
    Box("Kauai", -159.9362, 21.6523, -159.1782, 22.472),
    Box("Molokai", -157.327, 21.0328, -156.685, 21.2574),
    Box("Maui", -156.7061, 20.4712, -155.9289, 21.0743),
    Box("Big Island", -156.1346, 18.6619, -154.6985, 20.4492),
)

# Trail and garden boxes (min_lon, min_lat, max_lon, max_lat), in tagging order; last match wins.
LOCATION_BOXES = (
    Box("Kuliouou Ridge Trail", -157.72537, 21.303309, -157.71919, 21.32122),
    Box("Wahiawa Botanical Garden", -158.0192352613, 21.5014265529, -158.0145925283, 21.5041245046),
    Box("Foster Community Garden", -157.8598800302, 21.3149311581, -157.855797708, 21.3182194587),
    Box("Maunawili Demonstration Trail", -157.7829487403, 21.3569863645, -157.7752268314, 21.3655295525),
    Box("Manoa Falls Trail", -157.8014534712, 21.3322593, -157.798127532, 21.3427719396),
    Box("Ho'omaluhia Botanical Garden", -157.8135502338, 21.3779082884, -157.7915561199, 21.3970691079),
    Box("Na Pali Coast State Wilderness Park", -159.613624, 22.167098, -159.575601, 22.226422),
)

# Species names (as typed on the genotyping sheet) that are grouped as "Other PCR +".
OTHER_PCR_POSITIVE_SPECIES = (
    "Chabertia ovina",
    "Choriorhabditis cristata",
    "Choriorhabditis sp.",
    "Heterhabditis zealandica",
    "Mesorhabditis sp.",
    "no match",
    "C. kamaaina",
    "Rhabditis terricola",
    "Rhanditis tericola",
    "Teratorhabditis sp.",
    "Unknown",
    "unknown",
    "Oscheius sp.",
    "Panagrolaimus sp.",
    "-",
)

# Outcome classes from highest to lowest priority (rank 1 to 9); any other class ranks 10.
CLASS_PRIORITY = (
    "C. elegans",
    "C. oiwi",
    "C. tropicalis",
    "C. briggsae",
    "Other PCR +",
    "PCR -",
    "Not genotyped",
    "Tracks only",
    "No Nematode",
)

# Classes that mean no nematode was found; genotype counts leave them out.
NON_NEMATODE_CLASSES = ("Tracks only", "No Nematode")

# Classes that do not name one species.
NON_SPECIES_CLASSES = ("Other PCR +", "PCR -", "Not genotyped", "Tracks only", "No Nematode")

# Island names that the share charts show; any other island value becomes null there.
ISLAND_LEVELS = ("Kauai", "Oahu", "Molokai", "Maui", "Big Island")


def _staff(prefix: str, first: int, last: int, domain: str = "fieldlab.example") -> tuple[str, ...]:
    return tuple(f"{prefix}{n:02d}@{domain}" for n in range(first, last + 1))


@dataclass(frozen=True)
class SurveyConfig:
    """Parameters of one survey. The defaults describe the 2019 field trip in the sample tables."""

    project_id: str = "FIELD-2019-B"
    # Staff whose records belong to this survey; matched exactly (case and blanks count).
    collectors: tuple[str, ...] = field(default_factory=lambda: _staff("collector", 1, 8))
    isolators: tuple[str, ...] = field(default_factory=lambda: _staff("isolator", 1, 3))
    # Readings strictly above these thresholds were typed in Fahrenheit.
    substrate_fahrenheit_above: float = 35.0
    ambient_fahrenheit_above: float = 50.0
    # Cells of the genotyping sheet that mean "missing" (after trimming, case-sensitive).
    sheet_null_tokens: tuple[str, ...] = ("", "NA", "#N/A")
    # Plate label the isolation app stores when an isolation produced no plate.
    no_plate_label: str = "no plates"
    # Text a valid plate label contains (case-sensitive, anywhere).
    plate_label_marker: str = "S-"
    island_boxes: tuple[Box, ...] = ISLAND_BOXES
    island_default: str = "?"
    location_boxes: tuple[Box, ...] = LOCATION_BOXES
    other_pcr_species: tuple[str, ...] = OTHER_PCR_POSITIVE_SPECIES
    class_priority: tuple[str, ...] = CLASS_PRIORITY
    non_nematode_classes: tuple[str, ...] = NON_NEMATODE_CLASSES
    non_species_classes: tuple[str, ...] = NON_SPECIES_CLASSES
    island_levels: tuple[str, ...] = ISLAND_LEVELS
    # Terrain grid resolution: cells per degree (120 = 30 arc-second cells) and the sea value.
    terrain_cells_per_degree: int = 120
    terrain_sea_value: float = -32768.0
    # Terrain and app altitudes further apart than this (metres) are listed for checking by hand.
    altitude_gap_threshold_m: float = 100.0
    # Collections at most this far apart (metres), directly or through others, are one site.
    site_distance_m: float = 100.0
    # Public photo links.
    photo_base_url: str = "https://photos.fieldlab.example/c/"
    photo_source_dir: str = "../data/photos/id/"
    photo_target_dir: str = "../data/photos/c/"
    # Blocking of ordered windows: rows per block for ordered numbering within one group, and
    # rows per bucket when the global order of collection records is cut into ranges.
    order_block_rows: int = 1 << 20


DEFAULT_CONFIG = SurveyConfig()
