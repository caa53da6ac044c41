-- uses: checked_events
SELECT
    rule_name,
    (SELECT count(*) FROM checked_events) - count(failures) AS passed,
    count(failures) AS failed,
    count(*) FILTER (failures = 1) AS failed_only
FROM (
    VALUES ('fecha_valida'), ('tipo_evento_valido'), ('producto_valido'),
        ('usuario_valido'), ('sesion_presente'), ('precio_valido')
) AS rules (rule_name)
LEFT JOIN (SELECT unnest(broken) AS rule_name, len(broken) AS failures FROM checked_events) USING (rule_name)
GROUP BY rule_name
