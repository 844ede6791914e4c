"""Declared schemas of the input tables. All timestamps are timezone-naive UTC."""

SCHEMAS = {
    "radar_sites": """
        station string, place string, is_common boolean, latitude double, longitude double,
        altitude bigint, instrument_type string, platform_type string""",
    "archive_objects": "object_key string, size_bytes bigint, last_modified timestamp_ntz",
    "radar_volumes": """
        volume_id bigint, object_key string, station string, volume_ts timestamp_ntz,
        volume_number bigint, time_coverage_start string, time_coverage_end string""",
    "radar_sweeps": """
        sweep_id bigint, volume_id bigint, group_idx int, group_name string, sweep_number bigint,
        sweep_mode string, follow_mode string, prt_mode string, sweep_fixed_angle double,
        range_m array<double>""",
    "radar_rays": """
        sweep_id bigint, ray_idx int, station string, azimuth double, elevation double,
        time_ms double, received_at timestamp_ntz, dbzh array<double>, rhohv array<double>,
        zdr array<double>, phidp array<double>, vradh array<double>, ccorh array<double>""",
    "echo_labels": "label_id bigint, sweep_id bigint, ray_idx int, gate_idx int, echo_type string",
    "text_requests": "request_id bigint, submitted_at timestamp_ntz, query_text string, reply_text string",
    "batch_requests": """
        job_id bigint, submitted_at timestamp_ntz, stations string, start_time string, end_time string,
        max_files_per_station int, grid_size int, include_sweeps string, rechunk_size string""",
    "grid_stores": """
        store_id bigint, run_id bigint, station string, volume_ts timestamp_ntz,
        written_at timestamp_ntz, error_text string, coordinate_system string,
        variable_names array<string>, ny int, nx int, chunk_ny int, chunk_nx int,
        lat_min double, lat_max double, lon_min double, lon_max double""",
    "grid_tiles": "store_id bigint, moment string, tile_y int, tile_x int, cells array<double>",
    "raw_files": "file_id bigint, object_key string, content binary",
    "model_calls": """
        request_id bigint, submitted_at timestamp_ntz, query_text string, reply_text string, error_text string""",
}


def column_names(table: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [column.split()[0] for column in SCHEMAS[table].split(",")]
