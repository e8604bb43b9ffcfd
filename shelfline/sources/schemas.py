"""Expected schemas of the raw tables. All timestamps are UTC."""

RAW_SCHEMAS = {
    "catalog_entries": "entry_id bigint, kind string, name string, train_name string",
    "app_questions": (
        "question_id bigint, question_text string, question_category string, question_level int,"
        " question_type string, task_id bigint, is_active boolean"
    ),
    "app_product_questions": "prod_id bigint, question_id bigint",
    "app_users": (
        "user_id bigint, identification string, fullname string, role int, is_active boolean"
    ),
    "app_stores": (
        "store_id bigint, codbi string, nomcli string, nomcolonia string, nomgiro string,"
        " nomjefe string, cedi_name string, tamanio_1 string, tamanio_2 string, puertas int,"
        " gerencia_comercial string, gerencia_ventas string, lat double, lon double,"
        " is_active boolean"
    ),
    "app_routes": "route_id bigint, store_id bigint, user_id bigint, is_active boolean",
    "app_visits": (
        "visit_id bigint, store_id bigint, user_id bigint, created_at timestamp_ntz,"
        " completed_at timestamp_ntz, visit_completed boolean, is_active boolean,"
        " received_at timestamp_ntz"
    ),
    "app_images": (
        "img_id bigint, visit_id bigint, original_url string, subscene_type string, schema string,"
        " recognition_id bigint, is_active boolean, received_at timestamp_ntz"
    ),
    "rec_recognitions": (
        "recognition_id bigint, event_id bigint, labeled_image_path string, is_approved boolean,"
        " received_at timestamp_ntz"
    ),
    "rec_inferences": (
        "inference_id bigint, recognition_id bigint, library_object_id bigint, score double,"
        " bounding_box string"
    ),
    "app_auto_responses": (
        "aut_resp_id bigint, visit_id bigint, question_id bigint, answer string,"
        " received_at timestamp_ntz"
    ),
    "app_responses": (
        "resp_id bigint, visit_id bigint, question_id bigint, created_at timestamp_ntz,"
        " value string, received_at timestamp_ntz"
    ),
}
# Tables used only by individual reports; no mart depends on them.
REPORT_SCHEMAS = {
    "app_must_stock": "prod_id bigint, business_type string",
    "rec_display_photos": (
        "recognition_id bigint, visit_id bigint, subscene_type string, received_at timestamp_ntz"
    ),
    "rec_display_inferences": RAW_SCHEMAS["rec_inferences"],
}
ALL_SCHEMAS = RAW_SCHEMAS | REPORT_SCHEMAS


def expected_types(table: str) -> dict[str, str]:
    """Return a mapping of column names to type names, in schema order."""
    return dict(column.split() for column in ALL_SCHEMAS[table].split(","))
