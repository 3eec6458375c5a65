"""Classification rules for users, devices, networks, ISPs, plans and time of day.

Each rule is a ``when`` chain over built-in expressions; in every chain the
first matching rule wins. Rule lists are arguments with the defaults below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import norm

GUEST_ID = "00000000"
UNKNOWN = "unknown"

# ISP names grouped as local providers; spellings are kept as the platform reports them.
LOCAL_ISPS = ("cmc", "fpt", "hanot telecom", "htvc", "mobipone", "netnam", "sctv", "spt",
              "viettel", "vinaphone", "vnpt", "vtc")
# ISP names grouped as international cloud and CDN providers.
INTERNATIONAL_ISPS = ("akamai", "alibaba", "amazon", "aws", "azure", "cloudflare", "digitalocean",
                      "fastly", "gcp", "google", "ibm", "linode", "microsoft", "oracle", "ovh")


def fill_guest_id(user_id: Column, guest_id: str = GUEST_ID) -> Column:
    """Null or empty user ids become the shared guest id."""
    return F.coalesce(F.nullif(user_id, F.lit("")), F.lit(guest_id))


def classify_user(user_id: Column, guest_id: str = GUEST_ID) -> Column:
    """``guest`` for the shared guest id, else ``registered``."""
    return F.when(user_id == guest_id, F.lit("guest")).otherwise(F.lit("registered"))


def normalize_label(c: Column, null_as: str = UNKNOWN) -> Column:
    """``lower(trim(c))`` with null as ``unknown`` (the empty string stays empty)."""
    return F.coalesce(norm(c), F.lit(null_as))


def classify_device(platform: Column) -> Column:
    """Device type of a raw platform label: mobile, smarttv, ottbox, web or others."""
    p = normalize_label(platform)
    return (F.when(p.isin("android", "ios"), "mobile")
            .when(p.contains("smart"), "smarttv")
            .when(p.contains("ottbox"), "ottbox")
            .when(p.contains("web"), "web")
            .otherwise("others"))


def classify_network(network_type: Column) -> Column:
    """Connection family of a raw network label: wifi, ethernet, cellular, tethering, no_internet or others."""
    n = norm(network_type)
    return (F.when(n == "wifi", "wifi")
            .when(n.isin("ethernet", "cab"), "ethernet")
            .when(n.isin("3g", "4g", "5g", "wwan"), "cellular")
            .when(n.contains("tethering"), "tethering")
            .when(n == "no_internet", "no_internet")
            .otherwise("others"))


def classify_isp(proxy_isp: Column, local: Sequence[str] = LOCAL_ISPS,
                 international: Sequence[str] = INTERNATIONAL_ISPS) -> Column:
    """ISP group of a raw ISP label: local, international or unknown."""
    n = norm(proxy_isp)
    return (F.when(n.isin(*local), "local")
            .when(n.isin(*international), "international")
            .otherwise(UNKNOWN))


def flag_paid(plan_type: Column, free_types: Sequence[str] = ("giftcode",)) -> Column:
    """0 for a free plan type (gift codes), else 1."""
    return F.when(norm(plan_type).isin(*free_types), F.lit(0)).otherwise(F.lit(1)).cast("int")


def time_slot(ts: Column) -> Column:
    """Named part of the day from the hour; hour 0 and a null time are ``Night``."""
    h = F.hour(ts)
    return (F.when(h.between(1, 4), "Late Night")
            .when(h.between(5, 8), "Early Morning")
            .when(h.between(9, 12), "Morning")
            .when(h.between(13, 16), "Afternoon")
            .when(h.between(17, 20), "Evening")
            .otherwise("Night"))
