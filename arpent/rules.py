"""Business rules: sales filters, data quality thresholds and alert thresholds."""

from dataclasses import dataclass


@dataclass(frozen=True)
class City:
    """A city whose district ``d`` has the postal code ``base_code + d``."""

    base_code: int
    districts: int

    @property
    def postal_codes(self) -> list[str]:
        return [
            f"{self.base_code + district:05d}"
            for district in range(1, self.districts + 1)
        ]

    @property
    def department(self) -> str:
        return f"{self.base_code:05d}"[:2]


PARIS = City(base_code=75000, districts=20)
LYON = City(base_code=69000, districts=9)
MARSEILLE = City(base_code=13000, districts=16)


@dataclass(frozen=True)
class Rules:
    """The market filters and thresholds that a job applies.

    Attributes:
        city: The city whose districts are included.
        property_type: The exact ``type_local`` value to filter on.
        sale_nature: The exact ``nature_mutation`` value to filter on.
        min_area: The minimum plausible built area in square metres, inclusive.
        max_area: The maximum plausible built area in square metres, inclusive.
        price_floor: Prices at or below this value are treated as nominal rather than market prices.
        min_valid_pct: A delivery with a lower percentage of valid rows is rejected.
        alert_pct: A monthly change whose absolute value strictly exceeds this percentage raises an alert.
        ranking_size: The number of rows in a ranking.
    """

    city: City = PARIS
    property_type: str = "Appartement"
    sale_nature: str = "Vente"
    min_area: float = 9
    max_area: float = 500
    price_floor: float = 10_000
    min_valid_pct: float = 0.1
    alert_pct: float = 2
    ranking_size: int = 20


DEFAULT_RULES = Rules()
