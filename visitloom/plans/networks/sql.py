"""Provider panel similarity in plain SQL."""

from visitloom.plans.sql import PATIENT_CTES

APPROX_SIMILAR_PROVIDER_PANELS = f"""{PATIENT_CTES}, panel as (
    select *, count(*) over (partition by provider) size
    from (select distinct mrn, visit_prov_id provider from seen where mrn is not null)
)
select a.provider provider_a, b.provider provider_b, count(*) shared_patients,
    count(*) / (a.size + b.size - count(*)) similarity
from panel a join panel b on a.mrn = b.mrn and a.provider < b.provider
group by a.provider, b.provider, a.size, b.size
having 10 * count(*) >= a.size + b.size - count(*)"""
