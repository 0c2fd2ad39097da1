-- The repaired weather cells, back in rows.
SELECT
    obs_id, site_id, count(*) FILTER (filled)::INTEGER AS cells_filled,
    max(new_value) FILTER (channel = 'rain_point9_mm') AS rain_point9_mm,
    max(new_value) FILTER (channel = 'rain_point3_mm') AS rain_point3_mm,
    max(new_value) FILTER (channel = 'rain_point10_mm') AS rain_point10_mm,
    max(new_value) FILTER (channel = 'temp_point9_c') AS temp_point9_c,
    max(new_value) FILTER (channel = 'rain_point1_mm') AS rain_point1_mm,
    max(new_value) FILTER (channel = 'rain_point8_mm') AS rain_point8_mm,
    max(new_value) FILTER (channel = 'temp_point1_c') AS temp_point1_c,
    max(new_value) FILTER (channel = 'rain_point7_mm') AS rain_point7_mm,
    max(new_value) FILTER (channel = 'soil_moist_point1_0_to_7cm') AS soil_moist_point1_0_to_7cm,
    max(new_value) FILTER (channel = 'soil_moist_point1_7_to_28cm') AS soil_moist_point1_7_to_28cm,
    max(new_value) FILTER (channel = 'soil_moist_point1_28_to_100cm') AS soil_moist_point1_28_to_100cm,
    max(new_value) FILTER (channel = 'soil_moist_point1_100_to_255cm') AS soil_moist_point1_100_to_255cm,
    max(new_value) FILTER (channel = 'soil_moist_point8_0_to_7cm') AS soil_moist_point8_0_to_7cm,
    max(new_value) FILTER (channel = 'soil_moist_point8_7_to_28cm') AS soil_moist_point8_7_to_28cm,
    max(new_value) FILTER (channel = 'soil_moist_point8_28_to_100cm') AS soil_moist_point8_28_to_100cm,
    max(new_value) FILTER (channel = 'soil_moist_point8_100_to_255cm') AS soil_moist_point8_100_to_255cm
FROM repaired_weather_cells
GROUP BY obs_id, site_id
