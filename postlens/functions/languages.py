"""The recognised language codes and their English names.

Matching is exact and case-sensitive: any other code ('und', 'zh', 'EN',
empty or null) is not a recognised language.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 70 recognised language codes with their display names, in the table's
# order. 'Ahmharic' is the historical spelling kept for stored results; 'iw'
# and 'in' are the legacy codes for Hebrew and Indonesian.
LANGUAGE_NAMES: dict[str, str] = {
    "am": "Ahmharic", "ar": "Arabic", "bg": "Bulgarian", "bn": "Bengali", "bo": "Tibetan",
    "bs": "Bosnian", "ca": "Catalan", "ckb": "Sorani Kurdish", "cs": "Czech", "cy": "Welsh",
    "da": "Danish", "de": "German", "dv": "Maldivian", "el": "Greek", "en": "English",
    "es": "Spanish", "et": "Estonian", "eu": "Basque", "fa": "Persian", "fi": "Finnish",
    "fr": "French", "gu": "Gujarati", "hi": "Hindi", "hi-Latn": "Latinized Hindi", "hr": "Croatian",
    "ht": "Haitian Creole", "hu": "Hungarian", "hy": "Armenian", "in": "Indonesian", "is": "Icelandic",
    "it": "Italian", "iw": "Hebrew", "ja": "Japanese", "ka": "Georgian", "km": "Khmer",
    "kn": "Kannada", "ko": "Korean", "lo": "Lao", "lt": "Lithuanian", "lv": "Latvian",
    "ml": "Malayalam", "mr": "Marathi", "my": "Burmese", "ne": "Nepali", "nl": "Dutch",
    "no": "Norwegian", "or": "Oriya", "pa": "Panjabi", "pl": "Polish", "ps": "Pashto",
    "pt": "Portuguese", "ro": "Romanian", "ru": "Russian", "sd": "Sindhi", "si": "Sinhala",
    "sk": "Slovak", "sl": "Slovenian", "sr": "Serbian", "sv": "Swedish", "ta": "Tamil",
    "te": "Telugu", "th": "Thai", "tl": "Tagalog", "tr": "Turkish", "ug": "Uyghur",
    "uk": "Ukrainian", "ur": "Urdu", "vi": "Vietnamese", "zh-CN": "Simplified Chinese", "zh-TW": "Traditional Chinese",
}


def language_name(code: Column | str, names: dict[str, str] | None = None) -> Column:
    """English name of a language code, null when the code is not in the table.

    The table is a map literal evaluated inside the scan stage, so mapping
    codes costs no join and no shuffle whatever the data volume.
    """
    col = F.col(code) if isinstance(code, str) else code
    table = LANGUAGE_NAMES if names is None else names
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])
    return F.try_element_at(lookup, col)
