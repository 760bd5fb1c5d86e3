"""Settings shared by the jobs."""

import os
from datetime import UTC, datetime

SECRET_VARIABLE = "SYNCLINE_SECRET"

# Example deployment values. Jobs use them as defaults when called from Python, but never when
# run from the CLI.
EXAMPLE_LINK_BASE = "https://docs.example.com"
EXAMPLE_MIRROR_BASE = "https://mirror.example.org"
EXAMPLE_RESTORE_TIME = datetime(2025, 3, 6, 12, tzinfo=UTC)
EXAMPLE_HOLDOUT_START = datetime(2025, 3, 8, tzinfo=UTC)

# Per-server polling intervals: the delay between sync passes, and between accounts within a pass.
DEFAULT_CHECK_INTERVAL_S = 60
PAUSE_PER_ACCOUNT_S = 2

# HTTP timeouts, in order: logins and note writes, listings and fetches, document requests.
PANEL_TIMEOUT_S = 10
FETCH_TIMEOUT_S = 15
STORE_TIMEOUT_S = 60

# How long a panel's token is used before logging in again.
TOKEN_LIFETIME_S = 3000


class MissingSetting(ValueError):
    """Raised when a job is started without a required setting."""


class NotConfirmed(MissingSetting):
    """Raised when a job that clears notes is started without confirmation."""


def require_settings(**settings: object) -> None:
    """Raise :class:`MissingSetting` listing any ``settings`` that are unset or empty."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise MissingSetting(f"settings incomplete: {', '.join(missing)}")


def endpoint_secret(override: str | None) -> str:
    """Return the endpoint secret from ``override``, falling back to the environment. There is no default."""
    secret = os.environ.get(SECRET_VARIABLE) if override is None else override
    require_settings(**{f"secret (or {SECRET_VARIABLE})": secret})
    return secret


def require_confirmation(confirm: bool) -> None:
    """Raise :class:`NotConfirmed` unless clearing notes was explicitly confirmed."""
    if confirm is not True:
        raise NotConfirmed(
            "blanking notes drops their links and free text, and must be confirmed"
        )
