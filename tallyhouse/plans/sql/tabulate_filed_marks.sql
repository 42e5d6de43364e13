-- uses: tabulate_elections
FROM tabulate_elections
