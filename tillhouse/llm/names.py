"""Common given names, family names, titles and phonemes by script and gender, for name detection and generation."""

import unicodedata

FEMALE = "female"
MALE = "male"
NEUTRAL = "neutral"

GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Ingrid Isabel Jane Jennifer Julia
        Laura Linda Lucía Maria Marie Mary Olivia Priya Sarah Sophie Susan Ursula
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        Ahmed Andreas Antonio Carlos Daniel David Diego François George Hans Jacques James Javier John José Juan
        Jürgen Klaus Lukas Michael Paul Peter Pierre Rahul Richard Robert Thomas William
    """.split(),
    ("LATIN", NEUTRAL): "Alexis Charlie Dominique Jamie Leslie Robin Sasha".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("CYRILLIC", NEUTRAL): "Валя Женя Саша".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Family name stems, without the gendered suffix in languages that use one.
FAMILY_STEMS = {
    "LATIN": "Baker Becker Dubois Fischer García Hughes Lambert Meyer Moreau Navarro Romero Turner Wagner".split(),
    "CYRILLIC": "Волков Козлов Лебедев Морозов Новиков Орлов Соколов".split(),
    "GREEK": "Αλεξάκ Βασιλάκ Γιαννάκ Μανωλάκ Πετράκ Σταυράκ".split(),
}
FAMILY_ENDINGS = {
    ("CYRILLIC", FEMALE): "а",
    ("GREEK", FEMALE): "η",
    ("GREEK", MALE): "ης",
}
TITLES = {
    FEMALE: "Frau Madame Miss Mme Mrs Ms Señora Sra".split(),
    MALE: "Herr Monsieur Mr Señor Sr".split(),
    None: "Dr Mx Prof".split(),
}
# Self-introduction phrases that precede a name, and particles that can appear within one.
INTRODUCTIONS = (
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mein Name ist",
    "my name is",
    "меня зовут",
    "ονομάζομαι",
)
PARTICLES = "al bin da de del den der di du la le van von".split()
# For generating synthetic names: (consonants, vowels, given name suffixes by gender, family stem suffix).
PHONEMES = {
    "LATIN": ("bdfgklmnprstv", "aeiou", {FEMALE: "na", MALE: "ro"}, "ton"),
    "CYRILLIC": ("бвгдклмнпрст", "аеиоу", {FEMALE: "на", MALE: "слав"}, "нов"),
    "GREEK": ("βγδκλμνπρτ", "αειο", {FEMALE: "νία", MALE: "νος"}, "νάκ"),
}

GENDER_OF_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
GENDER_OF_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}


def script_of(character: str) -> str:
    """Return a letter's script, such as LATIN, taken from its Unicode name."""
    return unicodedata.name(character, "").partition(" ")[0]
