"""Fixed values the jobs must reproduce exactly.

These are behaviour-defining constants of the original desktop applications:
band thresholds and labels, default exchange rates, the history cap, the seed
employees and the snapshot naming rules.  Every job takes them as keyword
arguments whose defaults are the values below.
"""

# Salary band thresholds (roubles) and the labels the salary report prints:
# below 70000 is low, below 85000 is medium, anything else (NULL included) is high.
BAND_LOW_BELOW = 70000.0
BAND_MEDIUM_BELOW = 85000.0
BAND_LOW = "Низкая"
BAND_MEDIUM = "Средняя"
BAND_HIGH = "Высокая"

# Rates used when neither a live response nor a cached set is available:
# roubles per dollar, roubles per euro and euros per dollar (kept as given,
# it is not 81.5 / 94.0).
DEFAULT_USD_TO_RUB = 81.5
DEFAULT_EUR_TO_RUB = 94.0
DEFAULT_USD_TO_EUR = 0.86

# The currencies the converter can price; RUB is the base with rate 1.
CONVERTIBLE = ("USD", "EUR", "RUB")
BASE_CURRENCY = "RUB"

# Conversion history: capacity per session and the entry layout.
HISTORY_CAP = 20
HISTORY_ARROW = "→"

# Default search parameters of the register's search form.
DEFAULT_NAME_TERM = "ов"
DEFAULT_DEPARTMENT_TERM = "ops"
DEFAULT_MIN_SALARY = "85000"

# Snapshot file naming and the canvas size recorded when a save has none.
AUTOSAVE_FILE = "autosave_backup.png"
MANUAL_PREFIX = "drawing_"
SNAPSHOT_SUFFIX = ".png"
META_SUFFIX = "_meta.json"
DEFAULT_WIDTH = 1024
DEFAULT_HEIGHT = 768
AUTOSAVE_INTERVAL = "30 seconds"

# The ten employees a new, empty register is seeded with, in seed order
# (name, position, department, salary, hire_date); they receive ids 1..10.
SEED_EMPLOYEES = (
    ("Иванов Иван", "Разработчик", "IT", 85000.0, "2023-01-15"),
    ("Петров Петр", "Менеджер", "Sales", 75000.0, "2022-03-20"),
    ("Сидорова Анна", "Аналитик", "IT", 90000.0, "2023-06-10"),
    ("Козлов Дмитрий", "Дизайнер", "Marketing", 70000.0, "2023-02-28"),
    ("Новикова Елена", "HR-менеджер", "HR", 65000.0, "2022-11-15"),
    ("Морозов Алексей", "Разработчик", "IT", 88000.0, "2023-04-05"),
    ("Волкова Ольга", "Бухгалтер", "Finance", 72000.0, "2022-09-12"),
    ("Лебедев Игорь", "Тестировщик", "IT", 68000.0, "2023-07-22"),
    ("Соколов Максим", "Маркетолог", "Marketing", 73000.0, "2023-01-30"),
    ("Зайцева Татьяна", "Юрист", "Legal", 95000.0, "2022-12-08"),
)
