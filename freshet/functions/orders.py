"""Business definitions expressed as SQL over the order fields."""

from freshet.functions.numbers import finite_or_null, is_finite

# Producers send statuses with inconsistent case and padding.
STATUS = "lower(trim(order_status))"

AMOUNT = finite_or_null("price * quantity")

HAS_VALID_PRICE = f"(price > 0 AND {is_finite('price')})"

IS_OPEN = f"({STATUS} IN ('pending', 'paid', 'shipped'))"

# Void orders generate no revenue. An order with a null status still counts as a sale.
IS_VOID = f"coalesce({STATUS} IN ('cancelled', 'returned'), false)"
