"""String normalization and validation helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate, trim


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Case folding other letters could merge addresses that mail servers treat as distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_email(email: Column | str) -> Column:
    """Trim spaces from an email address and lowercase its ASCII letters. Tabs and other whitespace are preserved."""
    return ascii_lower(trim(email))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null or empty. A string of only spaces does not count as blank."""
    return coalesce(text, lit("")) == ""
