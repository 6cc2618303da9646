"""Business rules that correct errors and fill missing values in the product master."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderloom.operators.rules import fill_defaults, first_match, patch_rows

_SUBCATEGORY = "product_sub_category_name"
_CATEGORY = "product_category_name"


@dataclass(frozen=True)
class CategoryRule:
    """Assigns ``category`` to subcategories that are in ``names`` or contain ``fragment``."""

    category: str
    names: tuple[str, ...]
    fragment: str | None = None

    def matches(self) -> Column:
        is_exact_match = col(_SUBCATEGORY).isin(*self.names)
        if self.fragment is None:
            return is_exact_match
        return is_exact_match | col(_SUBCATEGORY).contains(self.fragment)


@dataclass(frozen=True)
class ProductRules:
    """Product cleansing rules. String matching is case- and whitespace-sensitive."""

    # Jerseys that the source mislabels as 'Shirt'. Listed by id, because real shirts exist too.
    jersey_ids: tuple[int, ...] = (713, 714, 715, 716, 881, 882, 883, 884)
    # Rules for products with a missing category; the first matching rule applies.
    categories: tuple[CategoryRule, ...] = (
        CategoryRule("Clothing", ("Gloves", "Shorts", "Socks", "Tights", "Vests")),
        CategoryRule(
            "Accessories", ("Locks", "Lights", "Headsets", "Helmets", "Pedals", "Pumps")
        ),
        CategoryRule("Components", ("Wheels", "Saddles"), fragment="Frames"),
    )
    fallback_category: str = "Others"
    missing_color: str = "N/A"

    def correct(self, products_df: DataFrame) -> DataFrame:
        """Reassign mislabelled jerseys to the 'Jerseys' subcategory."""
        return patch_rows(
            products_df, self._is_mislabelled_jersey, {_SUBCATEGORY: "Jerseys"}
        )

    def complete(self, products_df: DataFrame) -> DataFrame:
        """Fill missing colors and categories. Existing categories are never overwritten."""
        defaults = {"color": self.missing_color, _CATEGORY: self.derived_category}
        return fill_defaults(products_df, defaults)

    def deciding_rule(self) -> Column:
        """Return the applied rule's number: 1 for an existing category, each rule, then fallback."""
        conditions = [
            col(_CATEGORY).isNotNull(),
            *(rule.matches() for rule in self.categories),
        ]
        cases = [(condition, number) for number, condition in enumerate(conditions, 1)]
        return first_match(cases, len(conditions) + 1)

    @cached_property
    def _is_mislabelled_jersey(self) -> Column:
        return col("product_id").isin(*self.jersey_ids) & (col(_SUBCATEGORY) == "Shirt")

    @cached_property
    def derived_category(self) -> Column:
        """The category derived by applying the rules to a product's subcategory."""
        cases = [(rule.matches(), rule.category) for rule in self.categories]
        return first_match(cases, self.fallback_category)


DEFAULT_PRODUCT_RULES = ProductRules()
