"""Job parameter validation, run before any data is read or written."""

import posixpath
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from sirenlog.errors import InvalidParameter


def require_text(**values: object) -> None:
    """Raise `InvalidParameter` listing every parameter that is missing or blank."""
    missing = [
        name
        for name, value in values.items()
        if not (isinstance(value, str) and value.strip())
    ]
    if missing:
        raise InvalidParameter(f"missing required parameters: {', '.join(missing)}")


def require_distinct_paths(**paths: str) -> None:
    """Validate that all paths are set and distinct, so an output cannot overwrite an input."""
    require_text(**paths)
    if len({posixpath.normpath(path) for path in paths.values()}) < len(paths):
        raise InvalidParameter(f"{', '.join(paths)} must be different paths")


def require_positive(**values: object) -> None:
    """Validate that each parameter is a positive integer."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise InvalidParameter(
                f"{name} must be a whole number above zero, not {value!r}"
            )


def require_timezone(zone: str) -> None:
    """Validate that `zone` is an IANA time zone name."""
    require_text(zone=zone)
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError):
        raise InvalidParameter(f"unknown time zone: {zone!r}") from None
