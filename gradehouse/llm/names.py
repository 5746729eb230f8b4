"""Reference data for detecting and generating personal names, by writing script."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Honorifics, optionally followed by a full stop.
TITLES = {
    FEMALE: "Mrs Ms Miss Madame Mme Frau Señora Sra Госпожа Κυρία",
    MALE: "Mr Monsieur Herr Señor Sr Господин Κύριος",
    UNKNOWN: "Dr Prof Mx",
}

# Regex patterns for context that directly precedes a name (case-insensitive) or follows one.
NAME_PREFIX_CUES = (
    *(
        "name(?: is|d|(?=:))",
        "i am",
        "i'm",
        "dear",
        "hello",
        "hi",
        "attn",
        "contact",
        "signed",
    ),
    *(
        "(?:signed|written|posted|reviewed) by",
        "(?:from|to|cc|author)(?=:)",
        "spoke (?:to|with)",
    ),
    *("regards", "sincerely", "thanks", "patient", "colleague", "friend", "neighbou?r"),
    *("wife", "husband", "mother", "father", "son", "daughter", "sister", "brother"),
    *("m'appelle", "me llamo", "ich heiße", "nama saya", "меня зовут"),
)
NAME_SUFFIX_CUES = (
    *(
        " (?:said|says|wrote|writes|asked|told|replied|explained|sagte|dijo|a dit)",
        " was born",
    ),
    *(r"(?:, | \()(?:born|aged)", r", \d\d,", " <"),
)

# Particles within a name, which are left unchanged.
NAME_PARTICLES = "al bin binti da de del della der di dos du el la le van von"

# Words that are often capitalised next to a name but are not part of it.
NAME_STOPWORDS = """
    a about after all also an and are as ask at before but by call for from had has he her his i if
    in is it later my no not of on or our please she so that the their then they this to today
    tomorrow was we were when with yesterday you your
    monday tuesday wednesday thursday friday saturday sunday ceo jr md phd
"""


@dataclass(frozen=True)
class Script:
    """A writing script's common given names, and the letters and suffixes for synthetic names.

    ``gendered_family`` maps each gender to a regex for the family name suffixes that indicate it.
    """

    name: str
    vowels: str
    rare_vowels: str
    consonants: str
    given_names: Mapping[str, str]
    given_endings: Mapping[str, str]
    family_endings: Mapping[str, str]
    gendered_family: Mapping[str, str]


LATIN = Script(
    "Latin",
    vowels="aeiou",
    rare_vowels="àáâäèéêëìíîïòóôöùúûü",
    consonants="bcdfghklmnprstvz",
    given_names={
        FEMALE: """Aisha Alice Amanda Amy Ana Andrea Angela Anna Anne Ashley Barbara Camille Carmen
            Carol Caroline Catherine Charlotte Christine Claire Claudia Deborah Dewi Diana Elena
            Elizabeth Emily Emma Eva Fatima Francesca Giulia Hannah Helen Ingrid Isabel Isabelle
            Jane Jennifer Jessica Julia Julie Karen Kate Katherine Kimberly Laura Lauren Linda Lisa
            Lucia Lucy Margaret Maria Marie Marta Mary Melissa Michelle Monika Nancy Natalie Nicole
            Olga Olivia Patricia Priya Putri Rachel Rebecca Ruth Sandra Sara Sarah Siti Sofia Sophie
            Stephanie Susan Ursula Yuki""",
        MALE: """Adam Agus Ahmed Alejandro Alexander Ali Andreas Andrew Anthony Antonio Benjamin
            Brian Budi Carlos Charles Chris Christopher Daniel David Diego Donald Edward Eric
            Francisco Gary George Giuseppe Hans Hassan Henry Hiroshi Ivan Jack Jacob Jacques James
            Jason Javier Jeffrey John Jonathan Jorge Jose José Joseph Joshua Juan Kenneth Kevin
            Klaus Luca Luis Manuel Marco Martin Matthew Michael Miguel Mohammed Muhammad Nicholas
            Omar Pablo Patrick Paul Pedro Peter Pierre Rahul Richard Robert Ryan Samuel Stefan
            Stephen Steven Thomas Timothy Tom William""",
    },
    given_endings={FEMALE: "ina", MALE: "o", UNKNOWN: "is"},
    family_endings={FEMALE: "er", MALE: "er", UNKNOWN: "er"},
    gendered_family={},
)
CYRILLIC = Script(
    "Cyrillic",
    vowels="аеиоу",
    rare_vowels="ёыэюя",
    consonants="бвгдзклмнпрст",
    given_names={
        FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    },
    given_endings={FEMALE: "ина", MALE: "ий", UNKNOWN: "я"},
    family_endings={FEMALE: "ова", MALE: "ов", UNKNOWN: "енко"},
    gendered_family={FEMALE: "ова|ева|ина|ская", MALE: "ов|ев|ин|ский"},
)
GREEK = Script(
    "Greek",
    vowels="αεηιο",
    rare_vowels="άέήίόύώυω",
    consonants="βγδκλμνπρτ",
    given_names={
        FEMALE: "Άννα Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
        MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
    },
    given_endings={FEMALE: "ία", MALE: "ος", UNKNOWN: "ι"},
    family_endings={FEMALE: "οπούλου", MALE: "όπουλος", UNKNOWN: "όγλου"},
    gendered_family={FEMALE: "ου|η|ά", MALE: "ς"},
)
SCRIPTS = LATIN, CYRILLIC, GREEK

# Common letters of caseless scripts. Names in these are not detected but can appear in addresses.
OTHER_SCRIPT_LETTERS = {
    "Arabic": "ابتجدرسعفقكلمنهوي",
    "Devanagari": "कगचजतदनपबमयरलवसह",
    "Han": "王李张刘陈杨黄赵周吴明华文英",
    "Hangul": "김이박최정민서준지현",
    "Hebrew": "אבגדהוזחטילמנסרשת",
    "Hiragana": "あいかきさたなはまやらわ",
    "Katakana": "アイカキサタナハマヤラワ",
}
