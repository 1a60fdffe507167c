SELECT b.parent_id, b.component_id, p.code AS product, p.name, c.code AS component, c.name AS component_name,
       b.quantity, c.uom, CAST(b.quantity * c.unit_cost AS DECIMAL(14,4)) AS cost_per_unit
FROM bom_lines b JOIN products p ON p.id = b.parent_id JOIN products c ON c.id = b.component_id
ORDER BY product, component
