"""Synthetic CSV data covering the boundary values of each cleaning rule, plus malformed lines."""

import gzip
from pathlib import Path

HEADER = (
    "Date Mutation,Nature Mutation,Valeur Fonciere,Code Postal,Nom Commune,Type Local,"
    "Surface Reelle Bati,Nombre Pieces Principales"
)
VALID_LINES = [
    "2023-01-10,Vente,500000,75001,Paris 1,Appartement,50,2",
    "2023-01-20,Vente,360000,75001.0,Paris 1,Appartement,30,1",
    "2023-02-05,Vente,462000,75001,Paris 1,Appartement,40,2",
    "2023-02-05,Vente,462000,75001,Paris 1,Appartement,40,2",
    "2023-01-15,Vente,72000,75020,Paris 20,Appartement,9,1",
    '2023-03-15,Vente,4080000,75020,"Paris, ""20""",Appartement,500,9',
    "2023-04-01,Vente,10000.01,75002,Paris 2,Appartement,10",
]
FILTERED_LINES = [
    "2023-04-01,Vente,10000,75002,Paris 2,Appartement,10,1",
    "2023-04-01,Vente,90000,75002,Paris 2,Appartement,8.99,1",
    "2023-04-01,Vente,900000,75002,Paris 2,Appartement,500.01,9",
    "2023-04-01,Vente,90000,75002,Paris 2,Appartement,0,1",
    "2023-04-01,Vente,NaN,75002,Paris 2,Appartement,20,1",
    "2023-04-01,Vente,200000,75002,Paris 2,Appartement,,1",
    "2023-05-01,Vente,800000,75116,Paris 16,Appartement,60,3",
    "2023-05-01,Vente,300000,75000,Paris,Appartement,30,1",
    "2023-05-01,Vente,300000,750011,Paris,Appartement,30,1",
    "2023-05-01,Vente,150000,7500,Ailleurs,Appartement,60,3",
    "2023-05-01,Vente,300000,,,Appartement,30,1",
    "2023-05-01,Vente,900000,75003,Paris 3,Maison,90,4",
    "2023-05-01,Vente sur plan,300000,75003,Paris 3,Appartement,30,1",
    "2023-05-01,Vente,300000,75003,Paris 3,appartement,30,1",
]
MALFORMED_LINES = [
    "2023-05-01,Vente,300000,75003,Paris 3,Appartement,30,1,EXTRA",
    "",
    "   ",
]


def write_csv(
    path: Path,
    lines: list[str] = VALID_LINES + FILTERED_LINES + MALFORMED_LINES,
    header: str = HEADER,
) -> str:
    """Write a CSV file, gzipped if the path ends in ``.gz``, and return its parent directory."""
    content = "".join(f"{line}\n" for line in [header, *lines]).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path.parent)
