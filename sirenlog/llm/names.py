"""Common personal names and titles, used to detect names and to generate surrogates.

Names that are also common words or place names are excluded to avoid false positives.
"""

from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "unsexed_name"
FAMILY = "surname"


class Script(NamedTuple):
    """Known names and name-generation components for one writing system, all in lowercase.

    Pairs of endings are ordered (female, male).
    """

    vowels: str
    consonants: str
    female: list[str]
    male: list[str]
    family_stems: list[str]
    given_endings: tuple[str, str]
    family_endings: tuple[str, str]
    female_family_marks: tuple[str, ...]


SCRIPTS = {
    "LATIN": Script(
        "aeiou",
        "bcdfghklmnprstvz",
        """alice amelia anna barbara camila carmen catherine chiara claire daniela elena elizabeth
        emily emma fatima francesca hannah helen isabel jane jennifer jessica julia karen laura
        linda lucía margaret maria marie mary maría monika nathalie olivia patricia priya sabine
        sarah sofia sophie susan ursula""".split(),
        """ahmed alejandro andreas andrew antonio bob carlos charles daniel david edward françois
        giovanni hans henry jacques james javier john jorge joseph josé juan jürgen klaus luis
        matthew michael miguel mohammed nicolas pablo paul peter philippe pierre rahul richard
        robert stefan steven thomas william wolfgang""".split(),
        """anderson becker bernard costa dubois evans fischer garcia hoffmann jensen johnson lambert
        lopez miller moreau novak rossi sanchez schmidt silva smith torres wagner wilson""".split(),
        ("a", "o"),
        ("", ""),
        (),
    ),
    "CYRILLIC": Script(
        "аеиоу",
        "бвгдзклмнпрст",
        "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
        "александр алексей андрей борис дмитрий иван михаил николай павел сергей".split(),
        "волк козл кузнец мороз новик орл петр поп смирн сокол".split(),
        ("ина", "ий"),
        ("ова", "ов"),
        ("а", "я"),
    ),
    "GREEK": Script(
        "αειοω",
        "βγδκλμνπρτ",
        "άννα βασιλική δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία".split(),
        "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
        "αλεξ αντων γεωργ δημ νικολ παπαδ πετρ σταυρ".split(),
        ("ία", "ος"),
        ("οπούλου", "όπουλος"),
        ("ου", "η", "ή", "α", "ά"),
    ),
}

# Title regexes, keyed by the kind of given name that follows. Abbreviations may end in a full stop.
TITLES = {
    FEMALE: r"Mrs\.?|Ms\.?|Mme\.?|Mlle\.?|Madame|Frau|Sra\.|Srta\.|Señora|[Гг]оспожа|[Κκ]υρία",
    MALE: r"Mr\.?|Monsieur|Herrn?|Sr\.|Señor|[Гг]осподин|[Κκ]ύριος",
    GIVEN: r"Dr\.?|Prof\.",
}
