"""Keywords and patterns for parsing posts, defined as data so that callers can override them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

DEFAULT_ZONE = "America/Santiago"
ISLAND_ZONE = "Pacific/Easter"

# Session gap: consecutive posts about one location at most this far apart form one episode.
EPISODE_GAP_SECONDS = 3600

# Incident types and their upper-case keywords, in priority order. The first matching type is used.
TYPE_KEYWORDS = {
    "Fuga de gas": ("FUGA DE GAS",),
    "Materiales peligrosos": ("HAZMAT", "PELIGRO"),
    "Derrumbe / Colapso": ("DERRUMBE", "COLAPSO"),
    "Emergencia tecnica": ("EMERGENCIA TECNICA",),
    "Rescate / Atencion medica": ("RESCATE", "ATENCION MEDICA"),
    "Incendio vehicular": ("VEHICUL",),
    "Incendio forestal": ("FORESTAL", "PASTIZAL", "MATORRAL"),
    "Incendio estructural": ("ESTRUCTURAL", "CASA", "VIVIENDA", "DEPARTAMENTO"),
    "Incendio": ("INCENDIO",),
}

# Fallback types for posts that match no rule, and for rows from a table without a type column.
UNMATCHED_TYPE = "Incidente"
MISSING_TYPE = "No clasificado"

# Maps a unit code prefix, such as the B in B-12, to its unit kind.
UNIT_KINDS = {
    "B": "Carro Bomba",
    "Q": "Escalera Mecanica",
    "BR": "Brigada de Rescate",
    "RX": "Unidad de Rescate",
    "H": "HazMat",
    "Z": "Unidad de Mando",
    "M": "Motobomba",
    "A": "Ambulancia",
    "U": "Unidad Logistica",
    "BX": "Carro Bomba BX",
    "AP": "Autopluma",
    "UR": "Unidad Rescate UR",
    "RB": "Rescate/Bomba",
    "BT": "Bomba/Tanque",
    "CJ": "Comando/Jefatura",
    "QR": "Respuesta Rapida",
    "R": "Rescate",
    "K": "Codigo Local K",
    "X": "Codigo Local X",
    "MX": "Motobomba MX",
    "BM": "Bomba Movil",
    "RH": "Rehidratacion",
    "S": "Soporte",
}

# Stop words stripped from locations because they describe the incident rather than the place.
INCIDENT_WORDS = ("INCENDIO", "EMERGENCIA", "FORESTAL", "ESTRUCTURAL", "RESCATE")

# Prefixes that mark a post as closing an incident, as in "CONTROLADO: INCENDIO CALLE SUR 12".
FALSE_ALARM = "FALSO AVISO"
CLOSING_PHRASES = ("CONTROLADO", "FIN DE LAS LABORES", "SIN LESIONADOS", FALSE_ALARM)

# Radio codes such as 10-0-1: the canonical format, and a lenient one for hand-typed variants.
RADIO_CODE_PATTERN = r"10(?:-[0-9]+){1,2}"
LOOSE_RADIO_CODE_PATTERN = r"10[- ]?[0-9]+(?:[- ]?[0-9]+)?"


@dataclass(frozen=True, eq=False)
class ExtractionRules:
    """Configuration for extracting the incident type, location and units from a post.

    The defaults produce the standard tables. Each flag toggles one known limitation:

    * `fold_accents`: ignore accents, so that VEHÍCULO matches the keyword VEHICUL.
    * `units_from_dispatch_prefix`: extract the B-1 in "SALE B-1 A ..." as a unit.
    * `units_out_of_location`: strip unit codes from the location wherever they appear.
    * `legacy_unit_form`: format a code typed without its dash as "1-2", as in older exports.

    The lenient default for `location_noise` also strips the 1045 from "CALLE 1045"; pass
    `RADIO_CODE_PATTERN` to preserve such house numbers.
    """

    type_keywords: Mapping[str, tuple[str, ...]] = field(
        default_factory=TYPE_KEYWORDS.copy
    )
    unmatched_type: str = UNMATCHED_TYPE
    unit_kinds: Mapping[str, str] = field(default_factory=UNIT_KINDS.copy)
    incident_words: tuple[str, ...] = INCIDENT_WORDS
    radio_code: str = RADIO_CODE_PATTERN
    location_noise: str = LOOSE_RADIO_CODE_PATTERN
    location_suffix: str = ", Chile"
    fold_accents: bool = False
    units_from_dispatch_prefix: bool = False
    units_out_of_location: bool = False
    legacy_unit_form: bool = False


STANDARD_RULES = ExtractionRules()
LEGACY_RULES = ExtractionRules(legacy_unit_form=True)
