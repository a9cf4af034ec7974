"""Rule dictionaries of the price and basket service.

Each value below must stay exactly as listed: cleaning, item parsing and
matching give the service's answers only with these words and pairs. Every
operator that uses one takes it as an argument, with these as defaults.
"""

# Encoding repairs applied, in this order, to lower-cased survey text.
# Fifteen damaged words first, then five single-character repairs.
TEXT_REPAIRS = (
    ("atén", "atún"),
    ("maöz", "maíz"),
    ("azécar", "azúcar"),
    ("hémeda", "húmeda"),
    ("cµpsulas", "cápsulas"),
    ("tama¥o", "tamaño"),
    ("jos©", "jose"),
    ("m xico", "mexico"),
    ("jamàn", "jamón"),
    ("clµsico", "clásico"),
    ("pi¥a", "piña"),
    ("piïa", "piña"),
    ("tiburàn", "tiburón"),
    ("piquön", "piquín"),
    ("fàrmula", "fórmula"),
    ("àn", "ón"),
    ("ö", "í"),
    ("µ", "a"),
    ("¥", "ñ"),
    ("à", "ó"),
)

# Survey header names, in either dialect, and the column each one feeds.
HEADER_ALIASES = {
    "cadena_comercial": "chain",
    "Cadena": "chain",
    "producto": "product",
    "Producto": "product",
    "precio": "price",
    "Precio": "price",
    "latitud": "latitude",
    "LATITUD": "latitude",
    "longitud": "longitude",
    "LONGITUD": "longitude",
    "direccion": "address",
    "Direccion": "address",
}

# Columns a survey file must have to be loaded, in alphabetical order.
REQUIRED_COLUMNS = ("chain", "latitude", "longitude", "price", "product")

# Survey line columns and the names the catalog pipeline gives them.
SURVEY_COLUMN_NAMES = {
    "cadena_comercial": "chain",
    "producto": "product",
    "marca": "brand",
    "presentacion": "presentation",
    "categoria": "category",
    "precio": "price",
    "fecha_registro": "observed_raw",
    "direccion": "address",
    "latitud": "latitude",
    "longitud": "longitude",
}

# Outlier fences lie this many interquartile ranges beyond the quartiles.
OUTLIER_MULTIPLIER = 10.0

# Observation date formats, tried in order; anything else is no date.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# Words dropped from a basket item before it becomes a search term.
STOP_WORDS = ("piezas", "pz", "de", "con", "en", "el", "la", "los", "las", "un", "una", "y")

# Stop words that the spelling corrector never treats as misspellings.
CORRECTION_STOP_WORDS = ("piezas", "de", "con", "en", "el", "la", "los", "las", "un", "una", "y")

# Words of a basket item replaced by a canonical spelling.
SYNONYMS = {
    "litros": "lt",
    "litro": "lt",
    "kilos": "kg",
    "kilo": "kg",
    "gr": "g",
    "gramos": "g",
    "uno": "1",
    "leches": "leche",
    "huevos": "huevo",
    "latas": "lata",
    "paquetes": "paquete",
    "bolsas": "bolsa",
    "frascos": "frasco",
    "botes": "bote",
    "jitomates": "jitomate",
    "cebollas": "cebolla",
}

# Context exclusions: a token of the search term, and the phrases that then
# reject a catalog name, unless the term itself contains the phrase.
EXCLUSIONS = {
    "crema": ("dental", "depilacion", "nair", "aciclovir", "canesten", "hidratante bebe", "avellana", "cacao"),
    "sal": ("salchicha", "salsa", "salami", "salmon", "salvia"),
    "manzana": ("vinagre",),
    "mango": ("jugo", "boing", "nectar"),
    "limon": ("limonada", "refresco"),
    "naranja": ("jugo", "refresco", "nectar"),
    "uva": ("jugo", "refresco"),
    "leche": ("chocolate con leche",),
    "agua": ("aguardiente", "aguacate"),
}

# Fresh produce: a term with one of these tokens searches the product name
# instead of the full search name.
PRODUCE_WORDS = (
    "mango", "manzana", "naranja", "platano", "sandia", "melon", "papaya", "pera",
    "uva", "fresa", "limon", "toronja", "mandarina", "kiwi", "jitomate", "tomate",
    "cebolla", "papa", "zanahoria", "pepino", "calabaza", "brocoli", "lechuga",
    "espinaca", "chile", "aguacate", "verdolaga", "cilantro", "perejil", "apio",
    "betabel", "nopal",
)

# Unit words of a leading quantity and the factor to kilograms or litres.
UNIT_FACTORS = {
    "g": 0.001,
    "gr": 0.001,
    "gramos": 0.001,
    "oz": 0.02835,
    "onza": 0.02835,
    "onzas": 0.02835,
    "lb": 0.4536,
    "libra": 0.4536,
    "libras": 0.4536,
    "kg": 1.0,
    "kilo": 1.0,
    "kilos": 1.0,
    "l": 1.0,
    "lt": 1.0,
    "litro": 1.0,
    "litros": 1.0,
}

# Trailing units that may be moved to the front of an item, and the word
# written for each once moved.
TRAILING_UNIT_NAMES = {
    "l": "litros",
    "lt": "litros",
    "lts": "litros",
    "litro": "litros",
    "litros": "litros",
    "kg": "kg",
    "kilo": "kg",
    "kilos": "kg",
    "g": "gr",
    "gr": "gr",
    "gramos": "gr",
    "ml": "ml",
    "pz": "piezas",
    "piezas": "piezas",
}

# Words that make a spelling-tolerant search reject a catalog name.
DISTRACTORS = ("harina", "bebida", "polvo", "galletas")

# Basket costing defaults: search radius, stores per request, fuel price
# per litre, car economy in km per litre, and the Earth radius of the
# spherical distance, in metres.
RADIUS_M = 10_000.0
STORES_PER_REQUEST = 15
FUEL_PRICE_PER_LITRE = 25.0
KM_PER_LITRE = 12.0
EARTH_RADIUS_M = 6_378_100.0

# Text shown for a store with no known address.
NO_ADDRESS_TEXT = "Dirección no disponible"
