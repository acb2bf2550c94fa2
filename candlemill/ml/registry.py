"""Registry of saved models and their published versions."""

import uuid
from candlemill.sources.storage import VersionLog
from candlemill.sources.warehouse import Warehouse
