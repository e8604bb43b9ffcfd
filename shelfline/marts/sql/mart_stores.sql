SELECT store_id, codbi AS client_id, titled[1] AS client_name, titled[2] AS neighborhood,
       titled[3] AS business_type, titled[4] AS supervisor_name, titled[5] AS cedi,
       tamanio_1 AS size_1, tamanio_2 AS size_2, puertas AS doors,
       gerencia_comercial AS commercial_management, gerencia_ventas AS sales_management,
       lat AS latitude, lon AS longitude
FROM (
    SELECT *,
           [array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(typed), ' ')], ' ')
            FOR typed IN [nomcli, nomcolonia, nomgiro, nomjefe, cedi_name]] AS titled
    FROM app_stores
    WHERE is_active
)
