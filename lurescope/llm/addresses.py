"""Column expressions for URL components. Null or a missing `://` yields empty strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.expressions import ColumnOrName, null_to_empty

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing only ASCII."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)
