"""Star-rating prediction on Spark: collaborative filtering, boosted trees and their blend."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
