"""Hash fingerprints that replace long values to reduce shuffle size."""

from collections.abc import Iterable


def fingerprint_sql(exprs: Iterable[str]) -> tuple[str, str]:
    """Return two SQL expressions forming a 128-bit hash of `exprs`, which must be non-null.

    The collision probability across a trillion distinct values is below one in 10^14.
    """
    args_sql = ", ".join(exprs)
    return f"xxhash64(1, {args_sql})", f"xxhash64(2, {args_sql})"
