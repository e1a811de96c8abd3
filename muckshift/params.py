"""Constants of one migration, gathered in a frozen parameter object.

The legacy jobs hard-code a tenant, a city and a few department bands. They
are parameters here so another tenant or city can run the same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MigrationParams:
    # Tenant whose rows every target receives and replaces.
    tenant_id: int = 2
    # Six-digit city code; its first four digits are the in-city prefix.
    city_code: str = "410100"
    # District left out of the building-site dimension.
    excluded_area: str = "410122"
    # The city regulator: default department and root of the regulator tree.
    root_department: str = "410001"
    # Department ids of other cities' regulators (inclusive band) and one more
    # excluded unit; sites and cards issued by these are left out.
    excluded_band: tuple[int, int] = (410002, 411001)
    excluded_departments: tuple[int, ...] = (410001016,)
    # Valid district brigades a driver may belong to (inclusive).
    driver_departments: tuple[int, int] = (410001001, 410001015)
    # Role that receives every grant.
    admin_role_id: int = 999
    # User that becomes the tenant administrator after a load.
    admin_username: str = "admin"

    @property
    def city_prefix(self) -> str:
        return self.city_code[:4]


DEFAULT_PARAMS = MigrationParams()
