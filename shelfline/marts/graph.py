"""Which mart is built from what. Every job takes its inputs from here."""

import copy
import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import cached_property, wraps
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfline.marts import catalog, facts, images, recognitions, responses, sales_force
from shelfline.settings import Settings
from shelfline.sources.raw import FolderTables, RawTables
from shelfline.sources.scratch import materialize, scratch_folder
from shelfline.sources.warehouse import Warehouse

# The marts in the order in which a refresh writes them.
MART_NAMES = (
    "visits",
    "users",
    "stores",
    "routes",
    "questions",
    "products",
    "images",
    "recognitions",
    "responses",
)


def _planned(build: Callable[["Marts"], DataFrame]) -> property:
    """A table that a snapshot plans only once."""

    @wraps(build)
    def plan(marts: "Marts") -> DataFrame:
        marts = marts if marts.raw.is_snapshot else marts.snapshot()
        if build.__name__ not in marts._plans:
            marts._plans[build.__name__] = build(marts)
        return marts._plans[build.__name__]

    return property(plan)


class Marts:
    """The marts over one set of raw tables; none is written.

    Each use of a mart sees the raw tables as they are then, so one ``Marts`` can serve job after
    job. A job, or a batch of a stream, works on a ``snapshot``, within which all marts agree. Those
    that may read intermediate results are planned anew even there, as scratch folders come and go.
    """

    def __init__(self, raw: RawTables, settings: Settings | None = None):
        self.raw = raw
        self.spark = raw.spark
        self.settings = settings or Settings()
        self._plans: dict[str, DataFrame] = {}

    def snapshot(self) -> Self:
        """The marts over the raw tables opened anew, each just once."""
        fixed = copy.copy(self)
        fixed.raw, fixed._plans = self.raw.snapshot(), {}
        return fixed

    def compute_once(self, name: str, *columns: str) -> None:
        """Save some columns of one of a snapshot's tables, for all that is planned from now on."""
        self._plans[name] = materialize(getattr(self, name).select(*columns or "*"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MART_NAMES:
            raise KeyError(f"{name} is not one of {', '.join(MART_NAMES)}")
        return getattr(self, name)

    def as_of(self, time: datetime) -> "Marts":
        """The marts over the raw rows that had been received before ``time``."""
        return Marts(self.raw.as_of(time), self.settings)

    def of_visits(self, visits: DataFrame) -> "Marts":
        """The marts over the raw rows of some visits, whose ids have been saved as a table."""
        return Marts(self.raw.of_ids(visits, "visit_id"), self.settings)

    def of_photos(self, photos: DataFrame) -> "Marts":
        """The marts over the raw rows of some photos, for building their recognition mart."""
        return Marts(self.raw.of_ids(photos, "recognition_id"), self.settings)

    def in_sandbox(self) -> "Marts":
        """The same marts, writing to a new and empty namespace in the shared folder."""
        settings = replace(
            self.settings,
            target_namespace=f"{self.settings.target_namespace}_{uuid.uuid4().hex[:12]}",
            target_location=scratch_folder(self.spark),
        )
        return Marts(self.raw, settings)

    def stream(self, table: str) -> DataFrame:
        """A raw table as a stream."""
        return self.raw.stream(table, self.settings.max_batch_bytes)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.settings)

    @_planned
    def agents(self) -> DataFrame:
        return sales_force.get_field_agents(self.raw["app_users"], self.settings)

    @_planned
    def users(self) -> DataFrame:
        return sales_force.clean_users(self.agents)

    @_planned
    def visits(self) -> DataFrame:
        return sales_force.clean_visits(
            self.raw["app_visits"], self.agents, self.settings
        )

    @_planned
    def stores(self) -> DataFrame:
        return sales_force.clean_stores(self.raw["app_stores"])

    @_planned
    def routes(self) -> DataFrame:
        return sales_force.clean_routes(self.raw["app_routes"], self.agents)

    @_planned
    def tasks(self) -> DataFrame:
        return catalog.get_tasks(self.raw["catalog_entries"])

    @_planned
    def objects(self) -> DataFrame:
        return catalog.get_library_objects(self.raw["catalog_entries"])

    @_planned
    def questions(self) -> DataFrame:
        return catalog.clean_questions(self.raw["app_questions"], self.tasks)

    @_planned
    def products(self) -> DataFrame:
        links = self.raw["app_product_questions"]
        return catalog.clean_products(
            self.raw["catalog_entries"], links, self.questions
        )

    @_planned
    def unique_images(self) -> DataFrame:
        """The image mart without the recognition's outcome."""
        return images.unique_images(self.raw["app_images"], self.visits)

    @_planned
    def images(self) -> DataFrame:
        return images.with_recognition_outcome(
            self.unique_images, self.raw["rec_recognitions"]
        )

    @_planned
    def detections(self) -> DataFrame:
        return self.raw["rec_inferences"]

    @property
    def recognitions(self) -> DataFrame:
        runs = self.raw["rec_recognitions"]
        return recognitions.clean_recognitions(self.detections, runs, self.settings)

    def responses_from(self, auto: DataFrame, typed: DataFrame) -> DataFrame:
        """The final answers that a part of the raw answers gives."""
        questions = self.raw["app_questions"]
        return responses.clean_responses(
            auto, typed, questions, self.tasks, self.visits, self.settings
        )

    @property
    def responses(self) -> DataFrame:
        return self.responses_from(
            self.raw["app_auto_responses"], self.raw["app_responses"]
        )

    @_planned
    def photos(self) -> DataFrame:
        return facts.get_visit_photos(
            self.unique_images, self.visits, self.raw["rec_recognitions"]
        )

    @_planned
    def sightings(self) -> DataFrame:
        return facts.sightings(self.detections, self.photos)

    @_planned
    def sightings_by_cedi(self) -> DataFrame:
        """Sightings with their distribution centre, which is looked up per photo."""
        return facts.sightings(
            self.detections, sales_force.with_cedi(self.photos, self.stores)
        )

    @property
    def shelf_facts(self) -> DataFrame:
        return facts.build_detection_facts(
            self.recognitions, self.photos, self.stores, self.objects
        )


def _stored_table_property(table: str) -> property:
    return property(lambda marts: marts.warehouse.read(table))


class StoredMarts(Marts):
    """The marts as the last refresh wrote them, so that reports need not rebuild them."""

    visits = _stored_table_property("visits")
    users = _stored_table_property("users")
    stores = _stored_table_property("stores")
    routes = _stored_table_property("routes")
    questions = _stored_table_property("questions")
    products = _stored_table_property("products")
    images = _stored_table_property("images")
    unique_images = _stored_table_property("images")
    recognitions = _stored_table_property("recognitions")
    responses = _stored_table_property("responses")


Source = str | Marts


def open_marts(
    spark: SparkSession, source: Source, *, from_scratch: bool = False
) -> Marts:
    """A snapshot of what a job was given to run on: configured marts, or a folder of raw tables.

    A bare folder gets the default settings, so its tables go to the session's warehouse. Jobs that
    build on what they stored earlier ask for ``from_scratch``, which makes a run on a bare folder
    a trial in an empty namespace.
    """
    if isinstance(source, Marts):
        return source.snapshot()
    marts = Marts(FolderTables(spark, source)).snapshot()
    return marts.in_sandbox() if from_scratch else marts
