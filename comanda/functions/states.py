"""Order-state vocabularies and the dashboard buckets they map to.

Orders written by the old bulk loader use the seed vocabulary; orders run by
the live workflow use the live one.  Reports that count raw states keep the
strings apart; dashboard metrics first map both into seven buckets.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Live workflow states, in lifecycle order, then the failure state.
LIVE_STATES = (
    "procesando",
    "en_preparacion",
    "cocina_completa",
    "empaquetando",
    "pedido_en_camino",
    "entrega_delivery",
    "recibido",
    "fallido",
)

# Bulk-loader (seed) states, in lifecycle order.
SEED_STATES = ("procesando", "cocinando", "empacando", "enviando", "recibido")

# States in which the live workflow waits for a callback, each with a timer.
WAITING_STATES = LIVE_STATES[:6]

TERMINAL_STATES = ("recibido", "fallido")

# Retry markers are history rows written by this actor.
RETRY_ACTOR = "SYSTEM_RETRY"
KITCHEN_MARKER_STATE = "procesando"
DELIVERY_MARKER_STATE = "enviando"

# Dashboard buckets in display order, each with the raw states it gathers.
BUCKETS = (
    ("pendiente", ("procesando",)),
    ("en_preparacion", ("en_preparacion", "cocinando")),
    ("en_cocina", ("cocina_completa",)),
    ("empaquetado", ("empaquetando", "empacando")),
    ("en_delivery", ("pedido_en_camino", "enviando", "entrega_delivery")),
    ("entregado", ("recibido",)),
    ("cancelado", ("fallido",)),
)

BUCKET_NAMES = tuple(name for name, _ in BUCKETS)


def bucket_of(estado: Column | str) -> Column:
    """Dashboard bucket of a raw state; NULL for states outside every bucket."""
    pairs = [(state, name) for name, states in BUCKETS for state in states]
    mapping = F.create_map(*chain.from_iterable((F.lit(s), F.lit(b)) for s, b in pairs))
    col = F.col(estado) if isinstance(estado, str) else estado
    return F.try_element_at(mapping, col)
